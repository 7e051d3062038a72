-- uses: kept_commits
with mentions as (
    select repo_name, sha, committed_at, unnest(regexp_extract_all(
        translate(commit.message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '\b(?:close|closes|closed|fix|fixes|fixed|resolve|resolves|resolved) #([0-9]+)', 1
    )) as digits
    from kept_commits
), cited as (
    select distinct repo_name, sha, committed_at, try_cast(digits as int) as number
    from mentions
    where len(digits) <= 9
), linked as (
    select repo_name, sha, committed_at, number, min(issue_id) as issue_id
    from cited left join issue_events using (repo_name, number)
    group by all
)
select l.repo_name, sha, l.number as issue_number, l.issue_id,
    min(e.created_at)::timestamp as closed_at
from linked l left join issue_events e
    on e.issue_id = l.issue_id and e.action = 'closed' and e.created_at::timestamp >= committed_at
group by all
