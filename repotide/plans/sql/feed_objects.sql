-- Every feed record, with `doc` if its body is a JSON object.
select *, routing_key is not distinct from 'ent.commits.insert' as is_commit,
    case when json_type(try_cast(body as json)) = 'OBJECT' then try_cast(body as json) end as doc
from feed_records
