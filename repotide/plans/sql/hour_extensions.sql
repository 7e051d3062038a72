-- The totals of each commit hour per extension; an hour without files has a null extension.
-- uses: commit_rows, commit_files
select hour_start, extension, total_commits,
    coalesce(sum(additions), 0)::bigint as additions,
    coalesce(sum(deletions), 0)::bigint as deletions,
    coalesce(sum(added), 0)::bigint as added,
    coalesce(sum(removed), 0)::bigint as removed,
    coalesce(sum(modified), 0)::bigint as modified
from (select hour_start, count(*) as total_commits from commit_rows group by all)
left join (select hour_start, f.* from commit_rows join commit_files f using (record_id))
    using (hour_start)
where hour_start is not null
group by all
