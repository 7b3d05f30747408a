SELECT DISTINCT file_path AS path FROM season_lines WHERE suffix(file_path, '.csv')
