-- The totals of each commit row per extension.
-- uses: commit_files
select record_id, extension, count(*) as file_count,
    sum(additions)::bigint as additions, sum(deletions)::bigint as deletions,
    sum(added)::bigint as added, sum(removed)::bigint as removed, sum(modified)::bigint as modified
from commit_files
group by all
