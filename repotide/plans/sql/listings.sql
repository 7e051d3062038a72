-- One row per push row and distinct sha that it lists.
select distinct * from (
    select record_id, arrived_at, event_id, created_at::timestamp as created_at,
        repo.name as repo_name, payload.push_id, payload.ref, unnest(payload.commits).sha as sha
    from push_events
)
where sha is not null
