-- uses: kept_commits
with ranked as (
    select repo_name, address, count(*) as own,
        row_number() over ranking as place, sum(count(*)) over ranking as so_far,
        sum(count(*)) over (partition by repo_name) as total
    from kept_commits
    where address is not null
    group by repo_name, address
    window ranking as (partition by repo_name order by count(*) desc, address)
)
select repo_name, total::bigint as commits, count(*) as authors,
    arg_min(address, place) as top_author, max(own) / total as top_share,
    min(place) filter (2 * so_far > total) as bus_factor
from ranked
group by repo_name, total
