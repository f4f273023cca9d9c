SELECT * EXCLUDE (fetched_at) FROM loaded_rows
