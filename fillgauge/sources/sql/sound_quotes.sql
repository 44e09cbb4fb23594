SELECT DISTINCT * FROM feed_prices WHERE quoted_at IS NOT NULL AND price > 0
