-- The statistics update that counts for each collector and real hour.
select collector, hour_key, try_strptime(hour_key, '%Y-%m-%d %H') as hour_start, record_id,
    emitted_at::timestamp as emitted_at, total_commits, coalesce(files_edited, []) as files_edited,
    count(*) over (partition by collector, hour_key) as updates
from stats_updates
where regexp_full_match(hour_key, '\d{4}-\d\d-\d\d \d\d') and hour_start is not null
qualify row_number() over (
    partition by collector, hour_key order by emitted_at desc, total_commits desc, record_id
) = 1
