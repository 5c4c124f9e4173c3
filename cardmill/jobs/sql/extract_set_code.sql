SELECT DISTINCT seq, riot_id, split_part(riot_id, '-', 1) AS set_code FROM card_edits
