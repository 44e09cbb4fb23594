SELECT run_id, logical_time, epoch_ms(make_timestamp(epoch_us(logical_time))::DATE - 1) AS start_ms,
       start_ms + 86400000 AS end_ms
FROM load_runs
