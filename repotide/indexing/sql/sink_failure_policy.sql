select request_id, index_name, count(distinct attempt) over request as attempts,
    (min(failed_at) over request)::timestamp as first_failed_at, status_code,
    case when list_contains(causes, 'rejected_execution') then 'retry'
        when list_contains(causes, 'parse_failure') then 'drop' else 'report' end as action
from sink_failures
window request as (partition by request_id)
qualify row_number() over (partition by request_id order by attempt desc) = 1
