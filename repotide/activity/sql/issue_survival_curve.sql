with opened as (
    select issue_id, repo_id, created_at as opened_at from issue_events
    where action = 'opened'
    qualify row_number() over (partition by issue_id order by created_at, event_id) = 1
), ended as (
    select *, (
        select min(created_at) from issue_events e
        where e.issue_id = opened.issue_id and action = 'closed' and created_at >= opened_at
    ) as closed_at, (select max(created_at) from issue_events) as last_seen_at
    from opened
), ages as (
    select repo_id,
        ((epoch_us(coalesce(closed_at, last_seen_at)) - epoch_us(opened_at)) // 86400000000)::int
            as age_days,
        count(closed_at) as closed, count(*) - count(closed_at) as censored
    from ended
    group by all
), risks as (
    select *,
        sum(closed + censored) over (partition by repo_id order by age_days desc)::bigint as at_risk
    from ages
)
select repo_id, age_days, at_risk, closed, censored,
    product(1 - closed / at_risk) over (partition by repo_id order by age_days) as still_open
from risks
