SELECT * EXCLUDE (file_path, line_no) FROM logged_ticks
