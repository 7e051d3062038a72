-- Every feed record with its topic and the mirror's outcome for it.
-- uses: checked_records
select r.*, topic, if(wired, verdict, 'unrouted') as outcome
from checked_records r left join feed_routes using (routing_key)
