-- uses: dated_runs, good_lines, run_day_lines
-- The table is carried from run to run as the list of its days and orders.
WITH RECURSIVE batches AS (
    SELECT run_id, day, landed, row_number() OVER (ORDER BY ran_at, run_id) AS step,
           coalesce((SELECT list(order_uid) FROM run_day_lines l WHERE l.run_id = r.run_id), []) AS orders,
           (SELECT count(*) FROM swap_exports e ANTI JOIN good_lines USING (line_id)
            WHERE e.run_id = r.run_id AND NOT starts_with(csv_line, 'block_number')) AS bad_lines,
           (SELECT count(*)
            FROM (SELECT 1 FROM run_day_lines l WHERE l.run_id = r.run_id GROUP BY order_uid HAVING count(*) > 1))
               AS repeated_keys
    FROM dated_runs r
), history (step, stored_keys, status, stored) AS (
    SELECT 0::BIGINT, 0::BIGINT, '', []::STRUCT(day DATE, order_uid VARCHAR)[]
    UNION ALL
    SELECT step, clashes,
           CASE WHEN NOT landed THEN 'missing' WHEN bad_lines + repeated_keys + clashes > 0 THEN 'rejected'
                ELSE 'loaded' END AS outcome,
           if(outcome = 'loaded', others || [{'day': day, 'order_uid': o} FOR o IN orders], stored)
    FROM (
        SELECT b.*, h.stored, [s FOR s IN h.stored IF s.day <> b.day] AS others,
               len([s FOR s IN h.stored IF s.day <> b.day AND list_contains(b.orders, s.order_uid)]) AS clashes
        FROM history h JOIN batches b ON b.step = h.step + 1
    )
)
SELECT run_id, day, len(orders) AS batch_rows, bad_lines, repeated_keys, stored_keys, status, len(stored) AS table_rows
FROM batches JOIN history USING (step)
