-- uses: hour_documents
select hour_start, total_commits, files_edited from hour_documents
