-- uses: checked_records
select record_id, repo_text as repo_name,
    try_cast(if(json_type(doc, '$.payload.push_id') like '%INT', doc ->> '$.payload.push_id', null)
        as bigint) as push_id,
    try_cast(if(json_type(doc, '$.payload.size') like '%INT', doc ->> '$.payload.size', null)
        as int) as commit_size,
    event_time as created_at,
    list_transform(json_extract(doc, '$.payload.commits[*]'),
        lambda c: if(json_type(c, '$.sha') = 'VARCHAR', c ->> '$.sha', null)) as shas,
    coalesce(commit_size > 20, false) as is_large
from checked_records
where routing_key = 'evt.push.insert' and verdict = 'published'
