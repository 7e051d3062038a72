-- Each commit row's push under each view: of all pushes, of earlier ones, and of the last hour's.
-- uses: commit_rows, push_candidates
with seen as (
    select record_id, view,
        min(push) filter (rule = 'sha') as listing, min(push) filter (rule = 'large') as large
    from (select *, unnest(['all', 'earlier', 'live']) as view from push_candidates)
    where view = 'all' or age_us >= 0 and (view = 'earlier' or age_us < 3600000000)
    group by all
)
select view, record_id, sha, repo_name,
    case when repo_name is null then 'no_repo' when listing is not null then 'sha'
        when on_site then 'site' when large is not null then 'large' else 'none' end as match_kind,
    case match_kind when 'sha' then listing.push_id when 'site' then -1
        when 'large' then large.push_id end as push_id,
    case match_kind when 'sha' then listing.created_at when 'site' then committed_at
        when 'large' then large.created_at end as push_date,
    match_kind = 'site' as from_site
from (select *, unnest(['all', 'earlier', 'live']) as view from commit_rows)
left join seen using (record_id, view)
