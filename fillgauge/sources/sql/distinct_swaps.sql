-- Each swap once, with its time in epoch milliseconds and its day.
SELECT DISTINCT *,
       epoch_us(block_time) // 1000 AS trade_ts,
       make_timestamp(epoch_us(block_time))::DATE AS day
FROM swaps
