-- uses: kept_commits
select sha, repo_name, arrived_at::timestamp as first_arrived_at,
    count(*) over (partition by sha) as repo_count,
    first_value(repo_name) over (partition by sha order by arrived_at, record_id) as origin_repo
from kept_commits
qualify repo_count > 1
