-- uses: market_swaps, sound_quotes
WITH best AS (
    SELECT s.symbol, tx_hash, order_uid,
           max({'at': quoted_at, 'id': quote_id, 'price': q.price}) FILTER (received_at <= block_time) AS known,
           max({'at': quoted_at, 'id': quote_id, 'price': q.price}) AS latest
    FROM market_swaps s LEFT JOIN sound_quotes q ON q.symbol = s.symbol AND quoted_at <= block_time
    GROUP BY ALL
)
SELECT symbol, tx_hash, order_uid, known.id AS known_quote_id, known.price AS known_price,
       latest.id AS final_quote_id, latest.price AS final_price, known.id IS DISTINCT FROM latest.id AS revised
FROM best
