-- uses: routed_records
select arrived_at::date as arrival_day, routing_key, count(*) as records,
    coalesce(sum(strlen(body)), 0)::bigint as body_bytes,
    count(*) filter (outcome = 'unrouted') as unrouted,
    count(*) filter (outcome = 'oversize') as oversize,
    count(*) filter (outcome = 'malformed') as malformed,
    count(*) filter (outcome = 'invalid') as invalid,
    count(*) filter (outcome = 'published') as published
from routed_records
group by all
