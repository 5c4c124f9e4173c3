SELECT DISTINCT seq, riot_id,
  CASE WHEN d <> '' AND length(ltrim(d, '0')) <= 5 AND CAST(d AS BIGINT) <= 65535 THEN CAST(d AS INTEGER) END AS denominator
FROM (SELECT seq, riot_id, regexp_extract(riot_id, '^[^/]*/([0-9]+)', 1) AS d FROM card_edits)
