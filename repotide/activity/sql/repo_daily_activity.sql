-- uses: kept_pushes
with happenings as (
    select 'push' as topic, event_id, repo_id, created_at, actor_id, payload.size from kept_pushes
    union by name
    select 'pull' as topic, event_id, repo_id, created_at, actor_id, action, merged
    from pull_request_events
    union by name
    select 'issue' as topic, event_id, repo_id, created_at, actor_id, action from issue_events
    union by name
    select 'comment' as topic, event_id, repo_id, created_at, actor_id from comment_events
    union by name
    select 'fork' as topic, event_id, repo_id, created_at, actor_id from fork_events
)
select repo_id, created_at::date as activity_day, count(*) filter (topic = 'push') as pushes,
    coalesce(sum(size), 0)::bigint as pushed_commits,
    count(*) filter (topic = 'pull' and action = 'opened') as pulls_opened,
    count(*) filter (topic = 'pull' and action = 'closed' and merged) as pulls_merged,
    count(*) filter (topic = 'issue' and action = 'opened') as issues_opened,
    count(*) filter (topic = 'issue' and action = 'closed') as issues_closed,
    count(*) filter (topic = 'comment') as comments, count(*) filter (topic = 'fork') as forks,
    count(distinct actor_id) as actors
from happenings
group by all
