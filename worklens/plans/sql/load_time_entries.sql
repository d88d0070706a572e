SELECT * FROM load_time_entries
