-- The commits that following first parents finds for each large push.
-- uses: kept_pushes, kept_commits
with recursive walks as (
    select event_id, payload, c.repo_name, c.sha, c.parents[1].sha as parent, [c.sha] as visited
    from kept_pushes p join kept_commits c on c.repo_name = p.repo.name and c.sha = payload.head
    where payload.size > 20 and c.sha is distinct from payload.before
    union all
    select event_id, payload, c.repo_name, c.sha, c.parents[1].sha, list_append(visited, c.sha)
    from walks w join kept_commits c on c.repo_name = w.repo_name and c.sha = w.parent
    where len(visited) < payload.size and c.sha is distinct from payload.before
        and not list_contains(visited, c.sha)
)
select event_id, (len(visited) - 1)::int as steps_back, repo_name, payload.push_id, sha,
    coalesce(list_contains([entry.sha for entry in payload.commits], sha), false) as listed
from walks
