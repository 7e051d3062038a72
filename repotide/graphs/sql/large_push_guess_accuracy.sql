-- uses: matches, large_push_walks
with guesses as (
    select m.repo_name, count(w.sha) > 0 as is_walked,
        bool_or(w.sha is not null and w.push_id is not distinct from m.push_id) as is_right
    from matches m left join large_push_walks w on w.repo_name = m.repo_name and w.sha = m.sha
    where view = 'all' and match_kind = 'large'
    group by m.record_id, m.repo_name
)
select repo_name, count(*) as guessed, count(*) filter (is_right) as confirmed,
    count(*) filter (is_walked and not is_right) as contradicted,
    count(*) filter (not is_walked) as unsupported
from guesses
group by all
