-- uses: routed_records
with events as (
    select *,
        list_transform(json_extract(doc, ['$.actor.login', '$.org.login', '$.payload.action']),
            lambda value: if(json_type(value) = 'VARCHAR', value ->> '$', null)) as texts,
        list_transform(
            json_extract(doc, ['$.repo.id', '$.payload.comment.id', '$.payload.pull_request.id',
                '$.payload.issue.id', '$.payload.deployment.id', '$.payload.release.id',
                '$.payload.forkee.id', '$.payload.member.id', '$.payload.team.id',
                '$.payload.push_id']),
            lambda value: try_cast(if(json_type(value) like '%INT', value, null) as bigint)) as ids
    from routed_records
    where outcome = 'published' and not is_commit
)
select record_id, topic, entity_id as event_id, event_time as created_at, ids[1] as repo_id,
    repo_text as repo_name, texts[1] as actor_login, texts[2] as org_login, texts[3] as action,
    list_filter(ids[2:], lambda id: id is not null)[1] as subject_id
from events
