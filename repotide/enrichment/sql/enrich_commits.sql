-- uses: matches
select * exclude (view) from matches where view = 'all'
