SELECT symbol, * EXCLUDE (symbol) FROM ticks WHERE make_timestamp(time_ms * 1000)::DATE = DATE '2024-02-29'
