-- uses: feed_objects
select routing_key, identity ->> '$' as entity_key, record_id, arrived_at::timestamp as arrived_at
from (select *, if(is_commit, doc -> '$.url', doc -> '$.id') as identity from feed_objects)
where routing_key is not null and json_type(identity) = 'VARCHAR'
qualify row_number() over (partition by routing_key, entity_key order by arrived_at, record_id) = 1
