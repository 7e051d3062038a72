-- uses: commit_rows, commit_files
with kept as (
    select record_id, hour_start from commit_rows
    qualify row_number() over (partition by sha order by arrived_at, record_id) = 1
)
select hour_start, extension, total_commits,
    coalesce(sum(additions), 0)::bigint as additions,
    coalesce(sum(deletions), 0)::bigint as deletions,
    coalesce(sum(added), 0)::bigint as added,
    coalesce(sum(removed), 0)::bigint as removed,
    coalesce(sum(modified), 0)::bigint as modified
from (select hour_start, count(*) as total_commits from kept group by all)
left join (select * from kept join commit_files using (record_id)) using (hour_start)
where hour_start is not null
group by all
