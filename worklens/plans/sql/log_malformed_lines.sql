SELECT path, line_no, value FROM log_fields WHERE NOT matched
