with totals as (
    select record_id, collector, hour_key, emitted_at, total_commits,
        coalesce(list_sum([entry.additions for entry in files_edited]), 0)::bigint as additions,
        coalesce(list_sum([entry.deletions for entry in files_edited]), 0)::bigint as deletions
    from stats_updates
    where hour_key is not null
)
select record_id, collector, hour_key,
    coalesce(total_commits < lag(total_commits) over history, false) as is_reset,
    total_commits - if(is_reset, 0, lag(total_commits, 1, 0) over history) as commit_delta,
    additions - if(is_reset, 0, lag(additions, 1, 0) over history) as additions_delta,
    deletions - if(is_reset, 0, lag(deletions, 1, 0) over history) as deletions_delta
from totals
window history as (partition by collector, hour_key order by emitted_at, total_commits, record_id)
