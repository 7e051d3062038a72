-- uses: kept_pushes
select event_id, repo_id, payload.ref, lag(event_id) over branch as previous_event_id,
    lag(payload.head) over branch as expected_before, payload.before as actual_before,
    date_diff('second', lag(created_at) over branch, created_at) as gap_seconds
from kept_pushes
where payload.ref is not null
window branch as (partition by repo_id, payload.ref order by created_at, event_id)
qualify expected_before <> actual_before and actual_before <> repeat('0', 40)
