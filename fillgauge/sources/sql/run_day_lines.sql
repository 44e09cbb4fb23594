-- uses: good_lines, dated_runs
-- The good lines that fall on the day of their run.
SELECT l.*, r.day
FROM good_lines l JOIN dated_runs r USING (run_id)
WHERE make_timestamp(epoch_us(block_time))::DATE = r.day
