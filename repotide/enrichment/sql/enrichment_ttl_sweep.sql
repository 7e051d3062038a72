-- uses: commit_rows, push_candidates
with lifetimes as (
    select unnest([5, 15, 60, 360, 1440]) as ttl_minutes
), outcomes as (
    select ttl_minutes,
        case when repo_name is null then 'no_repo' when bool_or(rule = 'sha') then 'sha'
            when on_site then 'site' when bool_or(rule = 'large') then 'large'
            else 'none' end as outcome
    from lifetimes, commit_rows c
    left join push_candidates p
        on p.record_id = c.record_id and age_us >= 0 and age_us < ttl_minutes * 60000000::bigint
    group by ttl_minutes, c.record_id, repo_name, on_site
)
select ttl_minutes, count(*) filter (outcome = 'no_repo') as no_repo,
    count(*) filter (outcome = 'sha') as by_sha, count(*) filter (outcome = 'site') as by_site,
    count(*) filter (outcome = 'large') as by_large, count(*) filter (outcome = 'none') as unmatched
from lifetimes left join outcomes using (ttl_minutes)
group by all
