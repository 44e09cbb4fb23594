-- uses: market_improvements
SELECT * FROM market_improvements WHERE make_timestamp(trade_ts * 1000)::DATE = DATE '2024-02-29'
