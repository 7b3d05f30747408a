WITH complete AS (
  SELECT * FROM match_history
  WHERE "FTHG" IS NOT NULL
    AND "FTAG" IS NOT NULL
    AND "HTHG" IS NOT NULL
    AND "HTAG" IS NOT NULL
    AND "HS" IS NOT NULL
    AND "AS" IS NOT NULL
    AND "HST" IS NOT NULL
    AND "AST" IS NOT NULL
    AND "HF" IS NOT NULL
    AND "AF" IS NOT NULL
    AND "AC" IS NOT NULL
    AND "HY" IS NOT NULL
    AND "AY" IS NOT NULL
    AND "HR" IS NOT NULL
    AND "AR" IS NOT NULL
    AND "Bb1X2" IS NOT NULL
    AND "BbOU" IS NOT NULL
    AND "BbAH" IS NOT NULL
    AND "BbAHh" IS NOT NULL
    AND "HC" IS NOT NULL
    AND "Div" IS NOT NULL
    AND "HomeTeam" IS NOT NULL
    AND "AwayTeam" IS NOT NULL
    AND "FTR" IS NOT NULL
    AND "HTR" IS NOT NULL
    AND "B365H" IS NOT NULL AND CAST("B365H" AS VARCHAR) <> 'nan'
    AND "B365D" IS NOT NULL AND CAST("B365D" AS VARCHAR) <> 'nan'
    AND "B365A" IS NOT NULL AND CAST("B365A" AS VARCHAR) <> 'nan'
    AND "BWH" IS NOT NULL AND CAST("BWH" AS VARCHAR) <> 'nan'
    AND "BWD" IS NOT NULL AND CAST("BWD" AS VARCHAR) <> 'nan'
    AND "BWA" IS NOT NULL AND CAST("BWA" AS VARCHAR) <> 'nan'
    AND "IWH" IS NOT NULL AND CAST("IWH" AS VARCHAR) <> 'nan'
    AND "IWD" IS NOT NULL AND CAST("IWD" AS VARCHAR) <> 'nan'
    AND "IWA" IS NOT NULL AND CAST("IWA" AS VARCHAR) <> 'nan'
    AND "WHH" IS NOT NULL AND CAST("WHH" AS VARCHAR) <> 'nan'
    AND "WHD" IS NOT NULL AND CAST("WHD" AS VARCHAR) <> 'nan'
    AND "WHA" IS NOT NULL AND CAST("WHA" AS VARCHAR) <> 'nan'
    AND "VCH" IS NOT NULL AND CAST("VCH" AS VARCHAR) <> 'nan'
    AND "VCD" IS NOT NULL AND CAST("VCD" AS VARCHAR) <> 'nan'
    AND "VCA" IS NOT NULL AND CAST("VCA" AS VARCHAR) <> 'nan'
    AND "BbMxH" IS NOT NULL AND CAST("BbMxH" AS VARCHAR) <> 'nan'
    AND "BbAvH" IS NOT NULL AND CAST("BbAvH" AS VARCHAR) <> 'nan'
    AND "BbMxD" IS NOT NULL AND CAST("BbMxD" AS VARCHAR) <> 'nan'
    AND "BbAvD" IS NOT NULL AND CAST("BbAvD" AS VARCHAR) <> 'nan'
    AND "BbMxA" IS NOT NULL AND CAST("BbMxA" AS VARCHAR) <> 'nan'
    AND "BbAvA" IS NOT NULL AND CAST("BbAvA" AS VARCHAR) <> 'nan'
    AND "BbMxgt25" IS NOT NULL AND CAST("BbMxgt25" AS VARCHAR) <> 'nan'
    AND "BbAvgt25" IS NOT NULL AND CAST("BbAvgt25" AS VARCHAR) <> 'nan'
    AND "BbMxlt25" IS NOT NULL AND CAST("BbMxlt25" AS VARCHAR) <> 'nan'
    AND "BbAvlt25" IS NOT NULL AND CAST("BbAvlt25" AS VARCHAR) <> 'nan'
    AND "BbMxAHH" IS NOT NULL AND CAST("BbMxAHH" AS VARCHAR) <> 'nan'
    AND "BbAvAHH" IS NOT NULL AND CAST("BbAvAHH" AS VARCHAR) <> 'nan'
    AND "BbMxAHA" IS NOT NULL AND CAST("BbMxAHA" AS VARCHAR) <> 'nan'
    AND "BbAvAHA" IS NOT NULL AND CAST("BbAvAHA" AS VARCHAR) <> 'nan'
),
vocab_counts AS (
  SELECT 'Div' AS column_name, Div AS value, count(*) AS n FROM complete GROUP BY 2
  UNION ALL SELECT 'HomeTeam', HomeTeam, count(*) FROM complete GROUP BY 2
  UNION ALL SELECT 'AwayTeam', AwayTeam, count(*) FROM complete GROUP BY 2
  UNION ALL SELECT 'HTR', HTR, count(*) FROM complete GROUP BY 2
),
vocab AS (
  SELECT column_name, value,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS DOUBLE) AS idx, n
  FROM vocab_counts
)
SELECT
  "FTHG",
  "FTAG",
  "HTHG",
  "HTAG",
  "HS",
  "AS",
  "HST",
  "AST",
  "HF",
  "AF",
  "AC",
  "HY",
  "AY",
  "HR",
  "AR",
  "Bb1X2",
  "BbOU",
  "BbAH",
  "BbAHh",
  "HC",
  "B365H",
  "B365D",
  "B365A",
  "BWH",
  "BWD",
  "BWA",
  "IWH",
  "IWD",
  "IWA",
  "WHH",
  "WHD",
  "WHA",
  "VCH",
  "VCD",
  "VCA",
  "BbMxH",
  "BbAvH",
  "BbMxD",
  "BbAvD",
  "BbMxA",
  "BbAvA",
  "BbMxgt25",
  "BbAvgt25",
  "BbMxlt25",
  "BbAvlt25",
  "BbMxAHH",
  "BbAvAHH",
  "BbMxAHA",
  "BbAvAHA",
  c.FTR,
  (SELECT idx FROM vocab v WHERE v.column_name = 'Div' AND v.value = c.Div) AS Div,
  (SELECT idx FROM vocab v WHERE v.column_name = 'HomeTeam' AND v.value = c.HomeTeam) AS HomeTeam,
  (SELECT idx FROM vocab v WHERE v.column_name = 'AwayTeam' AND v.value = c.AwayTeam) AS AwayTeam,
  (SELECT idx FROM vocab v WHERE v.column_name = 'HTR' AND v.value = c.HTR) AS HTR
FROM complete c
