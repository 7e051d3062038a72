-- uses: feed_objects
with recursive nodes as (
    select record_id, routing_key, arrived_at, node.id, node.parent, node.key, node.type
    from feed_objects, json_tree(doc) as node
    where routing_key is not null
), paths as (
    select *, null::varchar as path from nodes where parent is null
    union all
    select child.*,
        if(above.type = 'ARRAY', above.path || '[]', concat_ws('.', above.path, child.key))
    from paths above join nodes child
        on child.record_id = above.record_id and child.parent = above.id
)
select routing_key, path,
    case when type = 'VARCHAR' then 'string' when type in ('BIGINT', 'UBIGINT', 'DOUBLE')
        then 'number' else lower(type) end as json_type,
    count(distinct record_id) as records,
    min(arrived_at)::timestamp as first_seen, max(arrived_at)::timestamp as last_seen
from paths
where path is not null
group by all
