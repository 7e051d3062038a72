-- uses: checked_records
with usable as (
    select * from checked_records where verdict = 'published'
), pushes as (
    select arrived_at, repo_text as repo_name, event_time as created_at,
        json_extract_string(doc, '$.payload.commits[*].sha') as shas,
        try_cast(if(json_type(doc, '$.payload.size') like '%INT', doc ->> '$.payload.size', null)
            as int) as size
    from usable
    where routing_key = 'evt.push.insert'
), parsed as (
    select *, nullif(regexp_extract(repo_text, 'repos/([^/]*/[^/]*)', 1), '') as repo_name,
        list_transform(
            [json_extract(doc, '$.files[*].additions'), json_extract(doc, '$.files[*].deletions')],
            lambda counts: list_sum(
                list_filter(counts, lambda n: json_type(n) like '%INT')::bigint[])) as lines,
        (doc ->> '$.commit.committer.name') is not distinct from 'GitHub'
            and (doc ->> '$.commit.committer.email') is not distinct from 'noreply@github.example'
            as on_site
    from usable
    where is_commit
), enriched as (
    select event_time, lines, repo_name is not null and (on_site or exists (
        select 1 from pushes p
        where p.repo_name = c.repo_name
            and p.arrived_at <= c.arrived_at and p.arrived_at > c.arrived_at - interval 1 hour
            and (list_contains(p.shas, c.entity_id) or p.size > 20 and p.created_at > c.event_time)
    )) as has_push
    from parsed c
)
select date_trunc('hour', event_time) as hour_start, count(*) as total_commits,
    coalesce(sum(lines[1]), 0)::bigint as additions,
    coalesce(sum(lines[2]), 0)::bigint as deletions,
    count(*) filter (has_push) as with_push, count(*) filter (not has_push) as without_push
from enriched
group by all
