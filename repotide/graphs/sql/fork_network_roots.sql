with recursive links as (
    select forkee_id as repo_id, repo_id as parent_id from fork_events e
    where forkee_id <> e.repo_id
    qualify row_number() over (partition by forkee_id order by created_at, event_id) = 1
), repos as (
    select repo_id from links union select parent_id from links
), rooted as (
    select repo_id, repo_id as root_id, 0 as depth from repos anti join links using (repo_id)
    union all
    select links.repo_id, root_id, depth + 1 from rooted join links on parent_id = rooted.repo_id
)
select repo_id, parent_id, root_id, depth,
    nullif(count(root_id) over (partition by root_id), 0) as network_size
from repos left join links using (repo_id) left join rooted using (repo_id)
