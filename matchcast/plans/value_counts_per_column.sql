SELECT 'FTHG' AS column_name, CAST("FTHG" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'FTAG' AS column_name, CAST("FTAG" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'HTHG' AS column_name, CAST("HTHG" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'HTAG' AS column_name, CAST("HTAG" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'HS' AS column_name, CAST("HS" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'AS' AS column_name, CAST("AS" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'HST' AS column_name, CAST("HST" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'AST' AS column_name, CAST("AST" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'HF' AS column_name, CAST("HF" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'AF' AS column_name, CAST("AF" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'AC' AS column_name, CAST("AC" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'HY' AS column_name, CAST("HY" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'AY' AS column_name, CAST("AY" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'HR' AS column_name, CAST("HR" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'AR' AS column_name, CAST("AR" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'Bb1X2' AS column_name, CAST("Bb1X2" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'BbOU' AS column_name, CAST("BbOU" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'BbAH' AS column_name, CAST("BbAH" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'BbAHh' AS column_name, CAST("BbAHh" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'HC' AS column_name, CAST("HC" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'Div' AS column_name, CAST("Div" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'HomeTeam' AS column_name, CAST("HomeTeam" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'AwayTeam' AS column_name, CAST("AwayTeam" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'FTR' AS column_name, CAST("FTR" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
UNION ALL
SELECT 'HTR' AS column_name, CAST("HTR" AS VARCHAR) AS value, count(*) AS n FROM match_history GROUP BY 2
