-- uses: kept_pushes, kept_commits, listings, commit_files
select p.event_id, p.repo.name as repo_name, p.payload.push_id, p.payload.size as commit_size,
    count(distinct l.sha) as listed, count(distinct c.sha) as found,
    count(distinct filename) as distinct_files,
    coalesce(sum(additions), 0)::bigint as additions,
    coalesce(sum(deletions), 0)::bigint as deletions,
    found is not distinct from commit_size as complete
from kept_pushes p
left join listings l on l.record_id = p.record_id
left join kept_commits c on c.repo_name = l.repo_name and c.sha = l.sha
left join commit_files f on f.record_id = c.record_id
group by 1, 2, 3, 4
