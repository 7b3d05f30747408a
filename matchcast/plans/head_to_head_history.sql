SELECT * FROM match_history m
WHERE EXISTS (
  SELECT 1 FROM fixture_requests r
  WHERE r.HomeTeam = m.HomeTeam AND r.AwayTeam = m.AwayTeam
)
