-- uses: latest_page_ticks
SELECT *, make_timestamp(time_ms * 1000)::DATE AS day FROM latest_page_ticks WHERE symbol = 'ETHUSDC'
