-- uses: commit_rows, commit_files
select hour_start, count(distinct record_id) filter (not late) as total_commits,
    count(extension) filter (not late) as file_count,
    coalesce(sum(additions) filter (not late), 0)::bigint as additions,
    coalesce(sum(deletions) filter (not late), 0)::bigint as deletions,
    count(distinct record_id) filter (late) as late_commits
from (select *, arrived_at::timestamp >= hour_start + interval 25 hours as late from commit_rows)
left join commit_files using (record_id)
where hour_start is not null
group by all
