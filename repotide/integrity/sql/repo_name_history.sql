-- uses: kept_pushes
with marked as (
    select repo_id, repo.name as repo_name, created_at, event_id,
        repo.name is distinct from lag(repo.name) over history as renamed
    from kept_pushes
    where repo.name is not null
    window history as (partition by repo_id order by created_at, event_id)
), numbered as (
    select *,
        (sum(renamed::int) over (partition by repo_id order by created_at, event_id))::int
            as version
    from marked
)
select repo_id, version, repo_name, min(created_at)::timestamp as valid_from,
    lead(valid_from) over (partition by repo_id order by version) as valid_to, count(*) as pushes
from numbered
group by repo_id, version, repo_name
