WITH lines AS (
  SELECT file_path, line_no, line FROM season_lines
  WHERE suffix(file_path, '.csv') AND line_no > 1 AND line <> ''
),
per_text AS (
  SELECT line, count(DISTINCT file_path) AS copies FROM lines GROUP BY line HAVING count(DISTINCT file_path) > 1
)
SELECT l.file_path, l.line_no, p.copies FROM lines l JOIN per_text p ON l.line = p.line
