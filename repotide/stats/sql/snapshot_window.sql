-- uses: commit_rows, commit_files
with arrivals as (
    select record_id, hour_start, time_bucket(interval 5 minutes, arrived_at::timestamp) as slot
    from commit_rows
), covered as (
    select hour_start, window_start, record_id,
        count(*) over (partition by hour_start, window_start) as total_commits
    from (select distinct hour_start, slot as window_start from arrivals)
    join arrivals using (hour_start)
    where slot <= window_start
), totals as (
    select hour_start, window_start, total_commits, extension as name,
        sum(additions)::bigint as additions, sum(deletions)::bigint as deletions,
        sum(added)::bigint as added, sum(removed)::bigint as removed,
        sum(modified)::bigint as modified
    from covered left join commit_files using (record_id)
    group by all
)
select hour_start, window_start, total_commits,
    coalesce(
        list(struct_pack(name, additions, deletions, added, removed, modified) order by name)
            filter (name is not null),
        []) as files_edited
from totals
group by all
