SELECT file_name, line_no, reason, field_no, line_text FROM ${delivered_lines} WHERE reason IS NOT NULL
