WITH reqs AS (
  SELECT DISTINCT request_id, Div, model_name, kickoff, requested_at FROM fixture_requests
)
SELECT Div, model_name, count(*) AS requests,
       count(*) FILTER (WHERE requested_at > kickoff) AS late,
       avg(date_diff('second', kickoff, requested_at) / 3600.0) FILTER (WHERE requested_at > kickoff) AS avg_delay_hours,
       max(date_diff('second', kickoff, requested_at) / 3600.0) FILTER (WHERE requested_at > kickoff) AS max_delay_hours
FROM reqs GROUP BY Div, model_name
