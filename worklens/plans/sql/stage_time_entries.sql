SELECT * FROM stage_time_entries
