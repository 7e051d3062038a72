with pushers as (
    select repo_id, actor_id, count(*) over (partition by repo_id) as size
    from push_events
    where actor_id is not null and not coalesce(ends_with(actor_login, '[bot]'), false)
    group by repo_id, actor_id
    qualify size >= 2
)
select a.repo_id as repo_a, b.repo_id as repo_b, count(*) as shared,
    count(*) / (a.size + b.size - count(*)) as jaccard
from pushers a join pushers b on a.actor_id = b.actor_id and a.repo_id < b.repo_id
group by a.repo_id, b.repo_id, a.size, b.size
having jaccard >= 0.5
