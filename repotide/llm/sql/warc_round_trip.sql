with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes,
        sha1(coalesce(html, '')) as payload_digest,
        max(page_id) over (partition by coalesce(html, '')) as original
    from pages
)
select page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 1000 and page_id < original, 'revisit', 'response') as record_type,
    if(payload_bytes >= 1000 and page_id < original, original, null) as refers_to
from payloads
