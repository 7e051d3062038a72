-- uses: commit_rows, push_candidates
select c.record_id, sha, repo_name, push.push_id, push.created_at as push_date,
    if(age_us > 0, 0, -age_us) / 1e6 as waited_seconds
from commit_rows c left join push_candidates p
    on p.record_id = c.record_id and rule = 'sha' and age_us < 3600000000 and age_us >= -3600000000
qualify row_number() over (partition by c.record_id order by push) = 1
