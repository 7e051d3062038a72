-- uses: kept_pushes
with marked as (
    select actor_id, repo_id, event_id, created_at, payload.size,
        coalesce(created_at > lag(created_at) over history + interval 30 minutes, true) as opens
    from kept_pushes
    where actor_id is not null
    window history as (partition by actor_id order by created_at, event_id)
), numbered as (
    select *, sum(opens::int) over (partition by actor_id order by created_at, event_id) as session
    from marked
)
select actor_id, min(created_at)::timestamp as session_start,
    max(created_at)::timestamp as session_end, count(*) as pushes,
    coalesce(sum(size), 0)::bigint as pushed_commits, count(distinct repo_id) as repos
from numbered
group by actor_id, session
