-- One row per entry in the file list of each commit row.
select record_id, file.filename,
    coalesce(nullif(regexp_extract(file.filename, '\.([a-z0-9]+)$', 1), ''), 'unknown')
        as extension,
    coalesce(file.additions, 0)::bigint as additions,
    coalesce(file.deletions, 0)::bigint as deletions,
    coalesce(file.additions, file.deletions) is not null as has_size,
    (file.status is not distinct from 'added')::bigint as added,
    (file.status is not distinct from 'removed')::bigint as removed,
    (file.status is not distinct from 'modified')::bigint as modified
from (select record_id, unnest(files) as file from commits)
