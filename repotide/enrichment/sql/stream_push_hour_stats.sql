-- uses: matches, commit_extensions
select date_trunc('hour', push_date) as push_hour, extension, count(*) as commits,
    sum(additions)::bigint as additions, sum(deletions)::bigint as deletions,
    sum(added)::bigint as added, sum(removed)::bigint as removed, sum(modified)::bigint as modified
from matches join commit_extensions using (record_id)
where view = 'live' and match_kind = 'sha'
group by all
