-- uses: kept_pushes
with tags as (
    select * from ref_events
    where type = 'ReleaseEvent' and ref_name is not null
    qualify row_number() over (partition by repo_id, ref_name order by created_at, event_id) = 1
), releases as (
    select repo_id, event_id, ref_name as tag, created_at,
        lag(ref_name) over history as previous_tag,
        date_diff('second', lag(created_at) over history, created_at) as gap_seconds
    from tags
    where prerelease is not true
    window history as (partition by repo_id order by created_at, event_id)
), released as (
    select p.repo_id, r.tag, p.event_id as push, p.actor_id, p.payload.size
    from kept_pushes p join releases r on r.repo_id = p.repo_id and r.created_at >= p.created_at
    qualify row_number() over (partition by p.event_id order by r.created_at, r.event_id) = 1
)
select repo_id, tag, created_at::timestamp as released_at, previous_tag, gap_seconds,
    count(push) as pushes, coalesce(sum(size), 0)::bigint as pushed_commits,
    count(distinct actor_id) as pushers
from releases left join released using (repo_id, tag)
group by all
