-- uses: distinct_swaps
WITH RECURSIVE seats AS (
    SELECT tx_hash, lower(trader) AS trader FROM distinct_swaps WHERE trader IS NOT NULL
), labels (trader, group_id) USING KEY (trader) AS (
    SELECT DISTINCT trader, trader FROM seats
    UNION ALL
    SELECT other.trader, min(changed.group_id)
    FROM labels changed
    JOIN seats own ON own.trader = changed.trader
    JOIN seats other ON other.tx_hash = own.tx_hash
    JOIN recurring.labels known ON known.trader = other.trader
    WHERE changed.group_id < known.group_id
    GROUP BY other.trader
)
SELECT DISTINCT trader, group_id, count(DISTINCT trader) OVER (PARTITION BY group_id) AS group_size,
       count(*) OVER (PARTITION BY group_id) AS group_swaps
FROM seats JOIN labels USING (trader)
