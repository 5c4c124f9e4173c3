SELECT DISTINCT seq, riot_id, split_part(regexp_extract(riot_id, '([^-]*)$', 1), '/', 1) AS collector_part FROM card_edits
