-- The first delivery of each push.
select * from push_events
qualify row_number() over (partition by event_id order by arrived_at, record_id) = 1
