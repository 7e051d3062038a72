-- uses: kept_commits
with recursive edges as (
    select repo_name, sha, unnest(parents).sha as parent from kept_commits
), deployments as (
    select deployment_id, repo_name, sha, environment, live_at
    from deployment_events
    join (
        select deployment_id, min(created_at)::timestamp as live_at from deployment_events
        where type = 'DeploymentStatusEvent' and state = 'success'
        group by all
    ) using (deployment_id)
    where type = 'DeploymentEvent'
    qualify row_number() over (partition by deployment_id order by created_at, event_id) = 1
), shipped(deployment_id, repo_name, sha) as (
    select deployment_id, repo_name, sha from deployments where environment is not null
    union
    select deployment_id, repo_name, parent from shipped join edges using (repo_name, sha)
)
select s.repo_name, s.sha, environment, deployment_id, live_at, d.sha as deployed_sha
from shipped s
semi join kept_commits c on c.repo_name = s.repo_name and c.sha = s.sha
join deployments d using (deployment_id)
qualify row_number() over (
    partition by s.repo_name, s.sha, environment order by live_at, deployment_id) = 1
