-- uses: checked_records
with records as (
    select *, list_transform(
        json_extract(doc, ['$._id."$oid"', '$.author.login', '$.commit.author.email',
            '$.commit.committer.name', '$.commit.committer.email', '$.commit.message']),
        lambda value: if(json_type(value) = 'VARCHAR', value ->> '$', null)) as texts
    from checked_records
    where is_commit and verdict = 'published'
)
select record_id, texts[1] as oid, entity_id as sha, repo_text as url, texts[2] as author_login,
    texts[3] as author_email, texts[4] as committer_name, texts[5] as committer_email,
    event_time as committer_date, texts[6] as message,
    if(json_type(doc, '$.commit.verification.verified') = 'BOOLEAN',
        doc ->> '$.commit.verification.verified', null)::boolean as verified,
    list_transform(json_extract(doc, '$.parents[*]'),
        lambda p: if(json_type(p, '$.sha') = 'VARCHAR', p ->> '$.sha', null)) as parent_shas,
    list_transform(json_extract(doc, '$.files[*]'), lambda f: struct_pack(
        filename := if(json_type(f, '$.filename') = 'VARCHAR', f ->> '$.filename', null),
        status := if(json_type(f, '$.status') = 'VARCHAR', f ->> '$.status', null),
        additions := try_cast(
            if(json_type(f, '$.additions') like '%INT', f ->> '$.additions', null) as int),
        deletions := try_cast(
            if(json_type(f, '$.deletions') like '%INT', f ->> '$.deletions', null) as int)
    )) as files
from records
