-- uses: newest_updates
with totals as (
    select hour_key, coalesce(entry.name, 'unknown') as name,
        coalesce(sum(entry.additions), 0)::bigint as additions,
        coalesce(sum(entry.deletions), 0)::bigint as deletions,
        coalesce(sum(entry.added), 0)::bigint as added,
        coalesce(sum(entry.removed), 0)::bigint as removed,
        coalesce(sum(entry.modified), 0)::bigint as modified
    from (select hour_key, unnest(files_edited) as entry from newest_updates)
    group by all
), lists as (
    select hour_key,
        list(struct_pack(name, additions, deletions, added, removed, modified) order by name)
            as entries
    from totals
    group by all
)
select hour_key, count(*) as collectors, sum(total_commits)::bigint as total_commits,
    coalesce(entries, []) as files_edited
from newest_updates left join lists using (hour_key)
group by hour_key, entries
