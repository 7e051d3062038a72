-- uses: commit_rows, listings
select c.record_id, c.sha, c.repo_name,
    first(p.push_id order by p.arrived_at, p.record_id) as push_id,
    first(p.created_at order by p.arrived_at, p.record_id) as push_date,
    first(p.ref order by p.arrived_at, p.record_id) as ref,
    count(distinct p.event_id) as pushes, count(distinct p.ref) as refs
from commit_rows c left join listings p using (repo_name, sha)
group by all
