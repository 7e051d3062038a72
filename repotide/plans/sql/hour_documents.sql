-- The statistics document of each commit hour.
-- uses: hour_extensions
select hour_start, total_commits,
    coalesce(
        list(struct_pack(name := extension, additions, deletions, added, removed, modified)
            order by extension) filter (extension is not null),
        []) as files_edited
from hour_extensions
group by all
