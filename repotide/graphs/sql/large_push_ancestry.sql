-- uses: large_push_walks
select * from large_push_walks
