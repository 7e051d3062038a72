-- uses: commit_rows, commit_files
with daily as (
    select committed_at::date as commit_day, extension, sum(additions + deletions)::bigint as churn
    from commit_rows join commit_files using (record_id)
    where committed_at is not null
    group by all
)
select commit_day,
    (row_number() over (partition by commit_day order by churn desc, extension))::int as position,
    extension, churn, churn / nullif(sum(churn) over (partition by commit_day), 0) as share
from daily
qualify position <= 5
