with recursive words as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents
), numbered as (
    select doc_id, len(words) as n_words, unnest(words) as word,
        generate_subscripts(words, 1) as position
    from words
), shingles as (
    select distinct doc_id, string_agg(word, ' ') over five_words as shingle
    from numbered
    window five_words as (
        partition by doc_id order by position rows between current row and 4 following)
    qualify position <= greatest(n_words - 4, 1)
), sizes as (
    select doc_id, count(shingle) as n_shingles
    from documents left join shingles using (doc_id)
    group by doc_id
), links as (
    select a.doc_id as one, b.doc_id as other
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id <> b.doc_id
    join sizes sa on sa.doc_id = a.doc_id
    join sizes sb on sb.doc_id = b.doc_id
    group by a.doc_id, b.doc_id, sa.n_shingles, sb.n_shingles
    having 100 * count(*) >= 80 * (sa.n_shingles + sb.n_shingles - count(*))
), reached(doc_id, other) as (
    select doc_id, doc_id from documents
    union
    select reached.doc_id, links.other from reached join links on links.one = reached.other
)
select doc_id, n_shingles, min(other) as component_id
from reached join sizes using (doc_id)
group by doc_id, n_shingles
