-- uses: kept_commits, commit_files
with totals as (
    select repo_name, filename, count(distinct record_id) as commits,
        sum(additions + deletions)::bigint as churn, count(distinct address) as authors
    from kept_commits join commit_files using (record_id)
    where filename is not null
    group by all
)
select repo_name,
    (row_number() over (partition by repo_name order by commits desc, churn desc, filename))::int
        as position,
    filename, commits, churn, authors
from totals
qualify position <= 10
