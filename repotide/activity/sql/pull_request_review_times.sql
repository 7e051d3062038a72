with opened as (
    select * from pull_request_events
    where action = 'opened'
    qualify row_number() over (partition by pull_request_id order by created_at, event_id) = 1
), waits as (
    select repo_id,
        date_diff('second', o.created_at, (
            select min(e.created_at) from pull_request_events e
            where e.pull_request_id = o.pull_request_id and e.action = 'closed' and e.merged
                and e.created_at >= o.created_at
        )) as to_merge,
        date_diff('second', o.created_at, (
            select min(c.created_at) from comment_events c
            where c.thread_id = o.pull_request_id and c.type = 'PullRequestReviewCommentEvent'
                and c.created_at >= o.created_at
                and c.actor_id is not null and c.actor_id is distinct from o.actor_id
        )) as to_review
    from opened o
), sorted as (
    select repo_id, count(*) as opened, count(to_merge) as merged, count(to_review) as reviewed,
        list(to_merge order by to_merge nulls last) as merges,
        list(to_review order by to_review nulls last) as reviews
    from waits
    group by all
)
select repo_id, opened, merged, reviewed, merges[(merged + 1) // 2] as merge_p50,
    merges[(merged * 9 + 9) // 10] as merge_p90, reviews[(reviewed + 1) // 2] as review_p50
from sorted
