SELECT DISTINCT seq, riot_id,
  regexp_full_match(split_part(regexp_extract(riot_id, '([^-]*)$', 1), '/', 1), '[0-9]+[aA*]?') AS is_main
FROM card_edits
