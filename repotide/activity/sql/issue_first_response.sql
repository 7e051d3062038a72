with opened as (
    select * from issue_events
    where action = 'opened'
    qualify row_number() over (partition by issue_id order by created_at, event_id) = 1
), answers as (
    select distinct * from comment_events
    where type = 'IssueCommentEvent' and actor_id is not null
        and not coalesce(ends_with(actor_login, '[bot]'), false)
)
select o.issue_id, o.repo_id, o.created_at::timestamp as opened_at, count(a.event_id) as responses,
    first(a.actor_id order by a.created_at, a.event_id) as responder_id,
    date_diff('second', o.created_at, min(a.created_at)) as response_seconds,
    date_diff('second', o.created_at, (
        select min(e.created_at) from issue_events e
        where e.issue_id = o.issue_id and e.action = 'closed' and e.created_at >= o.created_at
    )) as close_seconds
from opened o left join answers a
    on a.thread_id = o.issue_id and a.created_at >= o.created_at
    and a.actor_id is distinct from o.actor_id
group by o.issue_id, o.repo_id, o.created_at
