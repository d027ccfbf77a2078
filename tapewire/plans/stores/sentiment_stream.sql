SELECT * FROM streamed_store WHERE last_time IS NOT NULL
