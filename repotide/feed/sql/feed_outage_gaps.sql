with pairs as (
    select lag(arrival) over (order by arrival) as gap_start, arrival as gap_end
    from (select distinct arrived_at::timestamp as arrival from feed_records)
)
select gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 as gap_seconds,
    count(*) as backlog_records
from pairs join feed_records
    on arrived_at::timestamp >= gap_end and arrived_at::timestamp < gap_end + interval 5 minutes
where gap_end > gap_start + interval 10 minutes
group by all
