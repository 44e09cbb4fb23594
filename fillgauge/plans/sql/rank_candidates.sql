-- uses: time_distance
SELECT *, rank() OVER (PARTITION BY trade_ts ORDER BY diff_ms DESC, ts)::INTEGER AS place FROM time_distance
