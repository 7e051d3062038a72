-- uses: kept_commits
with started as (
    select * from deployment_events
    where type = 'DeploymentEvent'
    qualify row_number() over (partition by deployment_id order by created_at, event_id) = 1
), results as (
    select deployment_id, (min(created_at) filter (state = 'success'))::timestamp as succeeded_at,
        bool_or(state in ('failure', 'error')) as has_failed
    from deployment_events
    where type = 'DeploymentStatusEvent'
    group by all
), leads as (
    select repo_id, environment, succeeded_at, has_failed,
        date_diff('second', committed_at, succeeded_at) as waited
    from started
    left join results using (deployment_id)
    left join kept_commits using (repo_name, sha)
)
select repo_id, environment, count(*) as deployments, count(succeeded_at) as succeeded,
    count(*) filter (has_failed) as failed, count(*) filter (waited >= 0) as timed,
    (list(waited order by waited) filter (waited >= 0))[(timed + 1) // 2] as lead_p50
from leads
group by repo_id, environment
