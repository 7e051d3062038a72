-- uses: routed_records
with rejected as (
    select record_id, topic, entity_id, time_value ->> '$' as written,
        case when regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d')
                then 'offset'
            when json_type(time_value) like '%INT'
                and try_cast(written as bigint) between 0 and 4102444800000 then 'millis'
        end as repair
    from routed_records
    where outcome = 'invalid' and entity_id is not null and repo_text is not null
)
select record_id, topic, entity_id,
    case repair when 'offset' then try_strptime(written, '%Y-%m-%dT%H:%M:%S%z')::timestamp
        when 'millis' then epoch_ms(try_cast(written as bigint)) end as event_time,
    repair
from rejected
where event_time is not null
