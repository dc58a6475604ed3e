-- Every stored line, unchanged.
SELECT line_id, arrival_ts, value FROM text_lines
