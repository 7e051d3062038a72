-- Every commit row, with the fields that most statements derive from it.
select *,
    nullif(regexp_extract(url, 'repos/([^/]*/[^/]*)', 1), '') as repo_name,
    commit.committer.date::timestamp as committed_at,
    date_trunc('hour', committed_at) as hour_start,
    coalesce(commit.committer.name = 'GitHub'
        and commit.committer.email = 'noreply@github.example', false) as on_site,
    nullif(translate(trim(commit.author.email, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') as address
from commits
