-- uses: good_lines, dated_runs
WITH reruns AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY day ORDER BY ran_at, run_id) AS previous_run_id, day
    FROM dated_runs
    WHERE landed
    QUALIFY previous_run_id IS NOT NULL
), snapshots AS (
    SELECT run_id AS source_run, tx_hash, order_uid, struct_pack(*COLUMNS(* EXCLUDE (line_id, run_id))) AS fill
    FROM good_lines
    QUALIFY line_id = max(line_id) OVER (PARTITION BY run_id, tx_hash, order_uid)
)
SELECT run_id, tx_hash, order_uid, previous_run_id, day,
       CASE WHEN o.source_run IS NULL THEN 'added' WHEN n.source_run IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       o.fill.usd_value AS old_usd_value, n.fill.usd_value AS new_usd_value
FROM (FROM reruns JOIN snapshots ON source_run = previous_run_id) o
FULL JOIN (FROM reruns JOIN snapshots ON source_run = run_id) n USING (run_id, previous_run_id, day, tx_hash, order_uid)
WHERE o.fill IS DISTINCT FROM n.fill
