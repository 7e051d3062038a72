select collector, hour_key, record_id, total_commits, coalesce(files_edited, []) as files_edited
from stats_updates
where hour_key is not null
qualify row_number() over (
    partition by collector, hour_key order by arrived_at desc, record_id desc
) = 1
