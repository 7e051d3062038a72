-- uses: matches
with arrivals as (
    select arrived_at, match_kind from commits join matches using (record_id) where view = 'live'
    union all
    select arrived_at, null from push_events
), steps as (
    select date_trunc('week', arrived_at)::timestamp as step_start,
        count(match_kind) as commits_read, count(*) - count(match_kind) as pushes_read,
        count(*) filter (match_kind = 'no_repo') as quarantined,
        count(*) filter (match_kind in ('sha', 'site', 'large')) as with_push
    from arrivals
    group by all
)
select step_start, commits_read, pushes_read,
    sum(commits_read - quarantined) over so_far::bigint as total_published,
    sum(quarantined) over so_far::bigint as total_quarantined,
    sum(with_push) over so_far::bigint as total_with_push
from steps
window so_far as (order by step_start)
