-- uses: routed_records
select topic, outcome,
    case when outcome = 'oversize' then 'too_large'
        when outcome = 'invalid' and (entity_id is null or repo_text is null) then 'no_identity'
        when outcome = 'invalid' then 'no_usable_time'
        when coalesce(ltrim(body, E' \t\r\n'), '') = '' then 'no_body'
        when starts_with(ltrim(body, E' \t\r\n'), '{') then 'broken_object'
        else 'not_an_object' end as reason,
    count(*) as records, min(arrived_at)::timestamp as first_seen,
    max(arrived_at)::timestamp as last_seen, min(record_id) as example_record_id
from routed_records
where outcome not in ('published', 'unrouted')
group by all
