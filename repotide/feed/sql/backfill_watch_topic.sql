-- uses: checked_records
select entity_id as event_id, record_id, event_time as created_at,
    try_cast(if(json_type(doc, '$.repo.id') like '%INT', doc ->> '$.repo.id', null) as bigint)
        as repo_id,
    repo_text as repo_name,
    if(json_type(doc, '$.actor.login') = 'VARCHAR', doc ->> '$.actor.login', null) as actor_login,
    count(*) over (partition by entity_id) as deliveries
from checked_records
where routing_key = 'evt.watch.insert' and verdict = 'published'
qualify row_number() over (partition by entity_id order by arrived_at, record_id) = 1
