-- uses: commit_rows, commit_extensions
select record_id, extension, sha, strftime(hour_start, '%Y-%m-%d %H') as hour_key, file_count,
    additions, deletions, added, removed, modified
from commit_rows join commit_extensions using (record_id)
