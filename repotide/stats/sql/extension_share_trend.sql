-- uses: commit_rows, commit_files
with windows as (
    select window_end, extension, count(*) as files_7d
    from (
        select committed_at::date + unnest(range(7))::int as window_end, extension
        from commit_rows join commit_files using (record_id)
        where committed_at is not null
    )
    group by all
), overall as (
    select window_end, sum(files_7d) as files from windows group by all
)
select w.window_end, w.extension, w.files_7d, w.files_7d / o.files as share,
    coalesce(earlier.files_7d, 0) / all_earlier.files as previous_share
from windows w
join overall o on o.window_end = w.window_end
left join windows earlier
    on earlier.window_end = w.window_end - 7 and earlier.extension = w.extension
left join overall all_earlier on all_earlier.window_end = w.window_end - 7
