SELECT DISTINCT seq,
  CASE WHEN strpos(artist_text, ' & ') > 0 THEN substr(artist_text, 1, strpos(artist_text, ' & ') - 1) ELSE artist_text END AS result,
  CASE WHEN strpos(artist_text, ' & ') > 0 THEN substr(artist_text, strpos(artist_text, ' & ') + 3) END AS rest
FROM card_edits WHERE artist_text IS NOT NULL
