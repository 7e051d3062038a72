-- Every pair of a commit row and a push row that could be its push, and the rule that says so.
-- uses: commit_rows, listings
select c.record_id, 'sha' as rule, epoch_us(c.arrived_at) - epoch_us(p.arrived_at) as age_us,
    struct_pack(p.arrived_at, p.record_id, p.push_id, p.created_at) as push
from commit_rows c join listings p using (repo_name, sha)
union all
select c.record_id, 'large', epoch_us(c.arrived_at) - epoch_us(p.arrived_at),
    struct_pack(p.arrived_at, p.record_id, push_id := p.payload.push_id,
        created_at := p.created_at::timestamp)
from commit_rows c join push_events p on p.repo.name = c.repo_name
where p.payload.size > 20 and p.created_at > c.commit.committer.date
