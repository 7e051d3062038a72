-- uses: routed_records
select record_id, topic, outcome,
    if(outcome = 'published', entity_id, null) as entity_id,
    if(outcome = 'published', event_time, null) as event_time
from routed_records
