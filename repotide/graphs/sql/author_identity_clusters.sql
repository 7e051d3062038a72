-- uses: commit_rows
with recursive authors as (
    select address, sha, author.login, translate(trim(commit.author.name, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as name
    from commit_rows
    where address is not null
), clues as (
    select address, 'name ' || name as clue from authors where contains(name, ' ')
    union
    select address, 'login ' || login from authors where login <> ''
), links as (
    select distinct a.address as one, b.address as other from clues a join clues b using (clue)
), reachable as (
    select address, address as reached from authors
    union
    select address, other from reachable join links on one = reached
)
select address, min(reached) as identity, count(*) as cluster_size,
    (select count(distinct sha) from authors a where a.address = r.address) as commits
from reachable r
group by address
