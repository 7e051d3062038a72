-- uses: kept_pushes
with weeks as (
    select distinct repo_id, actor_id, date_trunc('week', created_at::date)::date as monday
    from kept_pushes
    where actor_id is not null and not coalesce(ends_with(actor_login, '[bot]'), false)
), contributors as (
    select repo_id, actor_id, min(monday) as cohort_week from weeks group by all
), chances as (
    select *,
        unnest(generate_series(0, ((select max(monday) from weeks) - cohort_week) // 7))::int
            as week_offset
    from contributors
)
select c.repo_id, cohort_week, week_offset, count(*) as cohort_size, count(monday) as active,
    count(monday) / count(*) as retention
from chances c left join weeks w
    on w.repo_id = c.repo_id and w.actor_id = c.actor_id and monday = cohort_week + 7 * week_offset
group by all
