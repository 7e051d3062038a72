-- uses: kept_commits, commit_files
select repo_name, extension, count(distinct record_id) as commits,
    count(distinct filename) as distinct_files, sum(additions + deletions)::bigint as churn,
    churn / nullif(sum(churn) over (partition by repo_name), 0) as share,
    row_number() over (partition by repo_name order by churn desc, extension) = 1 as is_main
from kept_commits join commit_files using (record_id)
group by repo_name, extension
