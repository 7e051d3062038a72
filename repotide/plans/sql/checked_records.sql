-- Every feed record with its required fields, and the `verdict` on it if its route were wired.
-- uses: feed_objects
with required as (
    select *,
        if(is_commit, doc -> '$.sha', doc -> '$.id') as id_value,
        if(is_commit, doc -> '$.url', doc -> '$.repo.name') as repo_value,
        if(is_commit, doc -> '$.commit.committer.date', doc -> '$.created_at') as time_value
    from feed_objects
)
select *,
    if(json_type(id_value) = 'VARCHAR', id_value ->> '$', null) as entity_id,
    if(json_type(repo_value) = 'VARCHAR', repo_value ->> '$', null) as repo_text,
    if(regexp_full_match(time_value ->> '$', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'),
        try_strptime(time_value ->> '$', '%Y-%m-%dT%H:%M:%SZ'), null) as event_time,
    case when strlen(body) > 5000000 then 'oversize' when doc is null then 'malformed'
        when entity_id is null or repo_text is null or event_time is null then 'invalid'
        else 'published' end as verdict
from required
