WITH heads AS (
  SELECT DISTINCT file_path, line AS header FROM season_lines
  WHERE suffix(file_path, '.csv') AND line_no = 1
)
SELECT header, count(*) AS files, CAST(len(string_split(header, ',')) AS INTEGER) AS columns
FROM heads GROUP BY header
