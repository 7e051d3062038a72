-- uses: commit_rows, commit_extensions
with numbered as (
    select record_id, arrived_at, hour_start,
        row_number() over (partition by hour_start order by arrived_at, record_id) as total_commits
    from commit_rows
    where hour_start is not null
)
select record_id, extension, strftime(hour_start, '%Y-%m-%d %H') as hour_key, total_commits,
    coalesce(sum(additions) over so_far, 0)::bigint as additions,
    coalesce(sum(deletions) over so_far, 0)::bigint as deletions,
    coalesce(sum(added) over so_far, 0)::bigint as added,
    coalesce(sum(removed) over so_far, 0)::bigint as removed,
    coalesce(sum(modified) over so_far, 0)::bigint as modified
from numbered left join commit_extensions using (record_id)
window so_far as (partition by hour_start, extension order by arrived_at, record_id)
