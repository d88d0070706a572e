SELECT path, value FROM log_file_lines
