with changes as (
    select distinct event_id, type, repo_id, ref_name, created_at::timestamp as created_at
    from ref_events
    where type in ('CreateEvent', 'DeleteEvent') and ref_type = 'branch' and ref_name is not null
), lives as (
    select event_id, repo_id, ref_name, created_at,
        case lead(type) over branch when 'DeleteEvent' then 'deleted'
            when 'CreateEvent' then 'recreated' else 'open' end as ending,
        lead(created_at) over branch as ended_at
    from changes
    window branch as (partition by repo_id, ref_name order by created_at, event_id)
    qualify type = 'CreateEvent'
)
select l.*, date_diff('second', l.created_at, ended_at) as lifetime_seconds,
    count(distinct p.event_id) as pushes
from lives l left join push_events p
    on p.repo_id = l.repo_id and p.payload.ref = 'refs/heads/' || ref_name
    and p.created_at::timestamp >= l.created_at
    and p.created_at::timestamp < coalesce(ended_at, 'infinity')
group by all
