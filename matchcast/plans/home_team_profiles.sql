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
)
SELECT
  HomeTeam, count(*) AS matches,
  list_sort(list_transform(map_entries(histogram("FTHG")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "FTHG",
  list_sort(list_transform(map_entries(histogram("FTAG")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "FTAG",
  list_sort(list_transform(map_entries(histogram("HTHG")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "HTHG",
  list_sort(list_transform(map_entries(histogram("HTAG")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "HTAG",
  list_sort(list_transform(map_entries(histogram("HS")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "HS",
  list_sort(list_transform(map_entries(histogram("AS")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "AS",
  list_sort(list_transform(map_entries(histogram("HST")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "HST",
  list_sort(list_transform(map_entries(histogram("AST")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "AST",
  list_sort(list_transform(map_entries(histogram("HF")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "HF",
  list_sort(list_transform(map_entries(histogram("AF")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "AF",
  list_sort(list_transform(map_entries(histogram("AC")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "AC",
  list_sort(list_transform(map_entries(histogram("HY")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "HY",
  list_sort(list_transform(map_entries(histogram("AY")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "AY",
  list_sort(list_transform(map_entries(histogram("HR")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "HR",
  list_sort(list_transform(map_entries(histogram("AR")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "AR",
  list_sort(list_transform(map_entries(histogram("Bb1X2")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "Bb1X2",
  list_sort(list_transform(map_entries(histogram("BbOU")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "BbOU",
  list_sort(list_transform(map_entries(histogram("BbAH")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "BbAH",
  list_sort(list_transform(map_entries(histogram("BbAHh")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "BbAHh",
  list_sort(list_transform(map_entries(histogram("HC")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "HC",
  avg("B365H") AS "B365H",
  avg("B365D") AS "B365D",
  avg("B365A") AS "B365A",
  avg("BWH") AS "BWH",
  avg("BWD") AS "BWD",
  avg("BWA") AS "BWA",
  avg("IWH") AS "IWH",
  avg("IWD") AS "IWD",
  avg("IWA") AS "IWA",
  avg("WHH") AS "WHH",
  avg("WHD") AS "WHD",
  avg("WHA") AS "WHA",
  avg("VCH") AS "VCH",
  avg("VCD") AS "VCD",
  avg("VCA") AS "VCA",
  avg("BbMxH") AS "BbMxH",
  avg("BbAvH") AS "BbAvH",
  avg("BbMxD") AS "BbMxD",
  avg("BbAvD") AS "BbAvD",
  avg("BbMxA") AS "BbMxA",
  avg("BbAvA") AS "BbAvA",
  avg("BbMxgt25") AS "BbMxgt25",
  avg("BbAvgt25") AS "BbAvgt25",
  avg("BbMxlt25") AS "BbMxlt25",
  avg("BbAvlt25") AS "BbAvlt25",
  avg("BbMxAHH") AS "BbMxAHH",
  avg("BbAvAHH") AS "BbAvAHH",
  avg("BbMxAHA") AS "BbMxAHA",
  avg("BbAvAHA") AS "BbAvAHA",
  list_sort(list_transform(map_entries(histogram("Div")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "Div",
  list_sort(list_transform(map_entries(histogram("HTR")), lambda e: {'n': -CAST(e.value AS BIGINT), 'v': e.key}))[1].v AS "HTR"
FROM complete
GROUP BY HomeTeam
