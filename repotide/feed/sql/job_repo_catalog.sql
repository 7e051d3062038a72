-- uses: routed_records
with events as (
    select *, (event_time, arrived_at, record_id) as place,
        try_cast(if(json_type(doc -> '$.repo.id') like '%INT', doc -> '$.repo.id', null) as bigint)
            as repo_id,
        if(json_type(doc -> '$.org.login') = 'VARCHAR', doc ->> '$.org.login', null) as org,
        if(topic = 'repository', doc ->> '$.payload.action', null) as action
    from routed_records
    where outcome = 'published' and not is_commit
)
select repo_id, last(repo_text order by place) as repo_name, last(org order by place) as org_login,
    count(distinct (topic, entity_id)) as events,
    min(event_time) as first_event_at, max(event_time) as last_event_at,
    max(event_time) filter (topic = 'push') as last_push_at,
    max(event_time) filter (action = 'archived') as archived_at,
    max(event_time) filter (topic = 'public' or action = 'publicized') as made_public_at
from events
where repo_id is not null
group by repo_id
