-- uses: kept_commits, kept_pushes
with recursive edges as (
    select * from (select repo_name, sha, unnest(parents).sha as parent from kept_commits)
    where parent is not null
), pushes as (
    select event_id, repo.name as repo_name, payload.ref, payload.before, payload.head
    from kept_pushes
), history(repo_name, tip, sha) as (
    select repo_name, tip, tip from (select repo_name, unnest([before, head]) as tip from pushes)
    union
    select repo_name, tip, parent from history join edges using (repo_name, sha)
), members as (
    select event_id, h.sha, bool_or(tip = head) as of_head, bool_or(tip = before) as of_before,
        bool_or(h.sha = before) as is_before, bool_and(c.sha is null) as is_gap
    from pushes p
    join history h on h.repo_name = p.repo_name and tip in (before, head)
    left join kept_commits c on c.repo_name = h.repo_name and c.sha = h.sha
    group by all
), compared as (
    select event_id, bool_or(of_head and is_before) as descends,
        bool_or(is_gap and not of_before) as may_descend, count(*) filter (not of_head) as lost
    from members
    group by all
)
select event_id, repo_name, ref,
    case when repo_name is null or before is null or head is null then 'undecided'
        when before = repeat('0', 40) then 'new_branch' when descends then 'fast_forward'
        when may_descend then 'undecided' else 'forced' end as verdict,
    if(verdict = 'forced', lost, null) as dropped
from pushes left join compared using (event_id)
