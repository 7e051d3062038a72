-- uses: hour_documents
select strftime(hour_start, '%Y-%m-%d %H') as hour_key, total_commits, files_edited
from hour_documents
