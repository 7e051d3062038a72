select pull_request_id, repo_id,
    case when action = 'closed' and merged then 'merged' when action = 'closed' then 'closed'
        else 'open' end as state,
    title, additions, deletions,
    (min(created_at) filter (action = 'opened') over pull)::timestamp as opened_at,
    created_at::timestamp as updated_at, event_id as last_event_id,
    count(distinct event_id) over pull as event_count
from pull_request_events
window pull as (partition by pull_request_id)
qualify row_number() over (partition by pull_request_id order by created_at desc, event_id desc) = 1
