-- The elements of every page that is a JSON array, and whether each is a sound tick.
WITH arrays AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS items FROM tick_pages
), elements AS (
    SELECT page_id, generate_subscripts(items, 1)::INTEGER AS position, symbol, fetched_at, unnest(items) AS item
    FROM arrays
)
SELECT page_id, position, symbol, fetched_at,
       CASE WHEN json_type(item, 'id') IN ('BIGINT', 'UBIGINT') THEN try_cast(item ->> 'id' AS BIGINT) END AS tick_id,
       try_cast(item ->> 'price' AS DECIMAL(38, 18)) AS price,
       try_cast(item ->> 'qty' AS DECIMAL(38, 18)) AS qty,
       try_cast(item ->> 'quoteQty' AS DECIMAL(38, 18)) AS quote_qty,
       CASE WHEN json_type(item, 'time') IN ('BIGINT', 'UBIGINT') THEN try_cast(item ->> 'time' AS BIGINT) END
           AS time_ms,
       CASE WHEN json_type(item, 'isBuyerMaker') = 'BOOLEAN' THEN (item ->> 'isBuyerMaker') = 'true' END
           AS is_buyer_maker,
       CASE WHEN json_type(item, 'isBestMatch') = 'BOOLEAN' THEN (item ->> 'isBestMatch') = 'true' END
           AS is_best_match,
       tick_id IS NOT NULL AND time_ms IS NOT NULL
           AND (price IS NULL) = ((item ->> 'price') IS NULL)
           AND (qty IS NULL) = ((item ->> 'qty') IS NULL)
           AND (quote_qty IS NULL) = ((item ->> 'quoteQty') IS NULL)
           AND (is_buyer_maker IS NULL) = ((item ->> 'isBuyerMaker') IS NULL)
           AND (is_best_match IS NULL) = ((item ->> 'isBestMatch') IS NULL) AS is_sound
FROM elements
