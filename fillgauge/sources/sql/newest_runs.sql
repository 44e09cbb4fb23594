-- uses: dated_runs
SELECT * FROM dated_runs WHERE landed QUALIFY row_number() OVER (PARTITION BY day ORDER BY ran_at DESC, run_id DESC) = 1
