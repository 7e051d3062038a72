-- uses: matches
select date_trunc('hour', arrived_at::timestamp) as arrival_hour, count(*) as processed,
    count(*) filter (match_kind in ('sha', 'site', 'large')) as with_push,
    count(*) filter (match_kind in ('none', 'no_repo')) as without_push,
    (sum(processed) over so_far)::bigint as total_processed,
    (sum(with_push) over so_far)::bigint as total_with_push,
    (sum(without_push) over so_far)::bigint as total_without_push
from matches join commits using (record_id)
where view = 'live'
group by arrival_hour
window so_far as (order by arrival_hour)
