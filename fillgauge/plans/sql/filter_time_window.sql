SELECT * FROM swaps WHERE make_timestamp(epoch_us(block_time))::DATE = DATE '2024-02-29'
