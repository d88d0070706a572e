SELECT log_date, log_time, level, component, content, ts, hour FROM parsed_logs
