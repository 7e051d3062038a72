-- uses: hour_extensions
select strftime(hour_start, '%Y-%m-%d %H') as hour_key, * exclude (hour_start) from hour_extensions
