with actions as (
    select created_at, repo_id, actor_id from push_events
    union all
    select created_at, repo_id, actor_id from fork_events
    union all
    select created_at, repo_id, actor_id from pull_request_events
), windows as (
    select time_bucket(interval 6 hours, created_at::timestamp) - to_hours(unnest([0, 6, 12, 18]))
        as window_start, repo_id, actor_id
    from actions
    where actor_id is not null
), counts as (
    select window_start, repo_id, count(distinct actor_id) as actors from windows group by all
)
select window_start,
    (row_number() over (partition by window_start order by actors desc, repo_id))::int as position,
    repo_id, actors
from counts
qualify position <= 10
