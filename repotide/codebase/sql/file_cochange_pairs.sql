-- uses: kept_commits, commit_files
with touches as (
    select repo_name, record_id, filename,
        count(*) over (partition by repo_name, filename) as commits
    from kept_commits join commit_files using (record_id)
    group by repo_name, record_id, filename
)
select a.repo_name, a.filename as file_a, b.filename as file_b, count(*) as together,
    a.commits as commits_a, b.commits as commits_b,
    count(*) / (a.commits + b.commits - count(*)) as jaccard
from touches a join touches b on a.record_id = b.record_id and a.filename < b.filename
group by a.repo_name, a.filename, b.filename, a.commits, b.commits
having count(*) >= 3
