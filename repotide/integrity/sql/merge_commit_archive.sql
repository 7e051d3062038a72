-- uses: commit_rows
select repo_name, sha, record_id, committed_at as committer_date,
    coalesce(len(files), 0)::int as file_count, count(*) over copies as deliveries,
    (min(arrived_at) over copies)::timestamp as first_arrived_at,
    arrived_at::timestamp as last_arrived_at
from commit_rows
where repo_name is not null
window copies as (partition by repo_name, sha)
qualify row_number() over (partition by repo_name, sha order by arrived_at desc, record_id desc) = 1
