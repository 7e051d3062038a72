with forkers as (
    select repo_id, actor_id, min(created_at) as forked_at
    from fork_events
    where actor_id is not null
    group by all
), merges as (
    select distinct pull_request_id from pull_request_events where action = 'closed' and merged
)
select f.repo_id, count(distinct f.actor_id) as forkers, count(distinct p.actor_id) as proposers,
    count(distinct p.actor_id) filter (m.pull_request_id is not null) as accepted
from forkers f
left join pull_request_events p
    on p.repo_id = f.repo_id and p.actor_id = f.actor_id and p.action = 'opened'
    and p.created_at between forked_at and forked_at + interval 14 days
left join merges m on m.pull_request_id = p.pull_request_id
group by all
