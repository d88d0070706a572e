SELECT * FROM load_time_entries WHERE hours > 0
