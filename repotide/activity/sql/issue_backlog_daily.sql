with changes as (
    select * from issue_events where action in ('opened', 'reopened', 'closed')
), days as (
    select *, unnest(generate_series(
        created_at::date, (select max(created_at)::date from changes), interval 1 day
    ))::date as backlog_day
    from changes
), states as (
    select repo_id, issue_id, backlog_day, last(action order by created_at, event_id) as state
    from days
    group by all
)
select repo_id, backlog_day, count(*) filter (state <> 'closed') as open_issues,
    count(*) filter (state = 'closed') as closed_issues
from states
group by all
