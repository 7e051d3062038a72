-- uses: matches
select record_id, live.sha, live.repo_name, live.match_kind as live_kind,
    live.push_id as live_push_id, whole.match_kind as full_kind, whole.push_id as full_push_id
from matches live join matches whole using (record_id)
where live.view = 'live' and whole.view = 'all'
    and (live_kind <> full_kind or live_push_id is distinct from full_push_id)
