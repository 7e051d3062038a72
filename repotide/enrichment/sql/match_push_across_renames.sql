-- uses: commit_rows, listings
with ids as (
    select repo.name as repo_name, last(repo_id order by arrived_at, record_id) as repo_id
    from push_events
    group by all
), unlisted as (
    select * from commit_rows anti join listings using (repo_name, sha) join ids using (repo_name)
)
select c.record_id, c.sha, c.repo_name, c.repo_id, l.repo_name as pushed_as, l.push_id,
    l.created_at as push_date
from unlisted c
join listings l on l.sha = c.sha and l.repo_name <> c.repo_name
join push_events p on p.record_id = l.record_id and p.repo_id = c.repo_id
qualify row_number() over (partition by c.record_id order by l.arrived_at, l.record_id) = 1
