-- uses: commit_rows
with numbered as (
    select *, row_number() over (partition by repo_name, sha order by arrived_at, record_id) as copy
    from commit_rows
), checks as (
    select record_id, unnest([
        if(repo_name is null, 'no_repo', null),
        if(committed_at is null, 'no_date', null),
        if(committed_at > arrived_at::timestamp + interval 5 minutes, 'future_date', null),
        if(committed_at < timestamp '1971-01-01', 'epoch_date', null),
        if(files is null, 'no_file_list', null),
        if(stats.additions <> coalesce(list_sum([file.additions for file in files]), 0)
            or stats.deletions <> coalesce(list_sum([file.deletions for file in files]), 0),
            'totals_differ', null),
        if(repo_name is not null and copy > 1, 'redelivered', null)
    ]) as problem, sha, repo_name
    from numbered
)
select * from checks where problem is not null
