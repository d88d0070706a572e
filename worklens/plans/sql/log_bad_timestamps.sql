SELECT path, line_no, log_date, log_time, component FROM parsed_logs WHERE ts IS NULL
