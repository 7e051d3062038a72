-- uses: commit_rows
with delays as (
    select committed_at::date as commit_day,
        greatest(0, date_diff('second', hour_start + interval 1 hour, arrived_at::timestamp))
            as delay
    from commit_rows
    where committed_at is not null
), sorted as (
    select commit_day, count(*) as commits, list(delay order by delay) as delays
    from delays
    group by all
)
select commit_day, commits, delays[(commits + 1) // 2] as p50_seconds,
    delays[(commits * 9 + 9) // 10] as p90_seconds,
    delays[(commits * 99 + 99) // 100] as p99_seconds, delays[commits] as max_seconds
from sorted
