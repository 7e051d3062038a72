-- uses: commit_rows, commit_files
with periods as (
    select record_id, unnest(['day', 'week', 'month', 'all']) as grain,
        unnest([date_trunc('day', committed_at), date_trunc('week', committed_at),
            date_trunc('month', committed_at), null])::date as period_start
    from commit_rows
    where committed_at is not null
), entries as (
    select * from periods join commit_files using (record_id)
    union all
    select * replace ('*' as extension) from periods left join commit_files using (record_id)
)
select grain, period_start, extension, count(distinct record_id) as commits,
    coalesce(sum(additions), 0)::bigint as additions,
    coalesce(sum(deletions), 0)::bigint as deletions,
    coalesce(sum(added), 0)::bigint as added,
    coalesce(sum(removed), 0)::bigint as removed,
    coalesce(sum(modified), 0)::bigint as modified
from entries
group by all
