-- uses: listings, commit_rows
select repo_name, sha, count(distinct event_id) as pushes, min(created_at) as first_pushed_at,
    sha in (select sha from commits) as known_elsewhere
from listings anti join commit_rows using (repo_name, sha)
where repo_name is not null
group by repo_name, sha
