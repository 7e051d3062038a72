with arrivals as (
    select record_id, date_trunc('hour', arrived_at::timestamp) as arrival_hour from commits
), hours as (
    select unnest(generate_series(min(arrival_hour), max(arrival_hour), interval 1 hour))
        as arrival_hour
    from arrivals
), counts as (
    select arrival_hour, count(record_id) as commits
    from hours left join arrivals using (arrival_hour)
    group by all
), weeks as (
    select now.arrival_hour, now.commits, list(past.commits order by past.commits) as past_week
    from counts now join counts past
        on hour(past.arrival_hour) = hour(now.arrival_hour) and past.arrival_hour < now.arrival_hour
        and past.arrival_hour >= now.arrival_hour - interval 7 days
    group by all
    having count(*) = 7
), medians as (
    select arrival_hour, commits, past_week[4] as baseline,
        list_sort([abs(n - past_week[4]) for n in past_week])[4] as deviation
    from weeks
)
select *, case when commits - baseline > greatest(5 * deviation, 5) then 'spike'
    when baseline - commits > greatest(5 * deviation, 5) then 'drop' else 'normal' end as verdict
from medians
