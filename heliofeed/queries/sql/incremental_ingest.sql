SELECT * FROM latest_batches
