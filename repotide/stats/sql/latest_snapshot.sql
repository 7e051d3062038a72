-- uses: newest_updates
select * exclude (hour_key) from newest_updates
