SELECT seq, count(*) AS copies FROM card_edits GROUP BY seq HAVING count(*) > 1
