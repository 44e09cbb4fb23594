-- Each tick once, with its day.
SELECT DISTINCT *, make_timestamp(time_ms * 1000)::DATE AS day
FROM ticks
