-- The first delivery of each repository's commits.
-- uses: commit_rows
select * from commit_rows
where repo_name is not null
qualify row_number() over (partition by repo_name, sha order by arrived_at, record_id) = 1
