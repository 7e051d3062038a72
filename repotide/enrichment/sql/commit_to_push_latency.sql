-- uses: kept_commits, listings
with waits as (
    select repo_name, date_diff('second', committed_at, min(created_at)) as latency
    from kept_commits join listings using (repo_name, sha)
    where committed_at is not null
    group by repo_name, sha, committed_at
), sorted as (
    select repo_name, count(*) filter (latency >= 0) as commits,
        count(*) filter (latency < 0) as negative,
        list(latency order by latency) filter (latency >= 0) as latencies
    from waits
    group by all
)
select repo_name, commits, negative, latencies[(commits + 1) // 2] as p50_seconds,
    latencies[(commits * 9 + 9) // 10] as p90_seconds, latencies[commits] as max_seconds
from sorted
