-- uses: commit_rows, push_candidates
select record_id, sha, repo_name, min(push).push_id as first_push_id,
    first(push.push_id order by push.created_at, push) as closest_push_id,
    date_diff('second', committed_at, min(push.created_at)) as closest_gap_seconds
from commit_rows left join push_candidates using (record_id)
where repo_name is not null
group by record_id, sha, repo_name, committed_at
having count(*) filter (rule = 'sha') = 0
