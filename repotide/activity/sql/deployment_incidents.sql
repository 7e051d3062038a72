with results as (
    select distinct event_id, created_at::timestamp as created_at, repo_id, environment,
        deployment_id, state = 'success' as succeeded
    from deployment_events
    where type = 'DeploymentStatusEvent' and state in ('success', 'failure', 'error')
), spells as (
    select *, count(*) filter (succeeded) over (
        partition by repo_id, environment order by created_at, event_id
        rows between unbounded preceding and 1 preceding) as spell
    from results
)
select first(event_id order by created_at, event_id) as event_id, repo_id, environment,
    min(created_at) as started_at, count(*) filter (not succeeded) as failures,
    count(distinct deployment_id) filter (not succeeded) as deployments,
    max(created_at) filter (succeeded) as recovered_at,
    max(deployment_id) filter (succeeded) as recovered_by,
    date_diff('second', started_at, recovered_at) as recovery_seconds
from spells
group by repo_id, environment, spell
having failures > 0
