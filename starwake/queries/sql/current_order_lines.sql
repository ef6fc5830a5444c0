-- with: current_lines
SELECT * FROM current_lines
