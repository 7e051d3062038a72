-- uses: checked_records
with member_events as (
    select record_id, arrived_at, event_time, doc ->> '$.payload.action' as action,
        try_cast(doc ->> '$.repo.id' as bigint) as repo_id,
        try_cast(doc ->> '$.payload.member.id' as bigint) as member_id
    from checked_records
    where routing_key = 'evt.member.insert' and entity_id is not null and event_time is not null
        and json_type(doc, '$.repo.id') like '%INT'
        and json_type(doc, '$.payload.member.id') like '%INT' and action in ('added', 'removed')
    qualify row_number() over (partition by entity_id order by arrived_at, record_id) = 1
), changes as (
    select * from member_events
    qualify action <> lag(action, 1, 'removed') over (
        partition by repo_id, member_id order by event_time, arrived_at, record_id
    )
)
select repo_id, member_id, ((row_number() over history + 1) // 2)::int as period_no,
    event_time as valid_from, lead(event_time) over history as valid_to
from changes
window history as (partition by repo_id, member_id order by event_time, arrived_at, record_id)
qualify action = 'added'
