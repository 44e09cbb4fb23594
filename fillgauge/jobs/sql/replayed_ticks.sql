-- uses: page_ticks, newest_runs
SELECT t.*, r.day
FROM newest_runs r JOIN page_ticks t ON t.symbol = 'ETHUSDC' AND t.fetched_at <= r.ran_at
QUALIFY row_number() OVER (PARTITION BY r.day, tick_id ORDER BY page_id DESC, position DESC) = 1
    AND make_timestamp(time_ms * 1000)::DATE = r.day
