SELECT * FROM swaps WHERE block_month BETWEEN DATE '2024-02-01' AND DATE '2024-03-01'
