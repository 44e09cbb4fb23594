-- Every run with the day that it loads, and whether it landed any line.
SELECT run_id, ran_at,
       make_timestamp(epoch_us(logical_time))::DATE - 1 AS day,
       run_id IN (SELECT run_id FROM swap_exports) AS landed
FROM load_runs
