-- uses: band_join
SELECT *, abs(trade_ts - ts) AS diff_ms FROM band_join
