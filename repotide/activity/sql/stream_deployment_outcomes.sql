with started as (
    select * from deployment_events
    where type = 'DeploymentEvent'
    qualify row_number() over (partition by deployment_id order by created_at, event_id) = 1
)
select d.deployment_id, d.repo_id, d.environment, d.created_at::timestamp as started_at,
    coalesce(s.state, 'timeout') as outcome,
    date_diff('second', d.created_at, s.created_at) as duration_seconds
from started d left join deployment_events s
    on s.deployment_id = d.deployment_id and s.type = 'DeploymentStatusEvent'
    and s.state in ('success', 'failure', 'error')
    and s.created_at between d.created_at and d.created_at + interval 1 hour
qualify row_number() over (partition by d.deployment_id order by s.created_at, s.event_id) = 1
