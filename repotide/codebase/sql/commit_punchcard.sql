-- uses: kept_commits
select repo_name, isodow(committed_at)::int as weekday, hour(committed_at)::int as hour_of_day,
    count(*) as commits, count(*) filter (on_site) as site_commits,
    count(*) / sum(count(*)) over (partition by repo_name) as share
from kept_commits
where committed_at is not null
group by 1, 2, 3
