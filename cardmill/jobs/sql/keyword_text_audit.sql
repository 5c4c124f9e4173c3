WITH words AS (
    SELECT id, lower(rtrim(name, ' ')) AS keyword FROM catalog_keywords WHERE rtrim(name, ' ') <> ''
), judged AS (
    SELECT c.id AS card_id, k.keyword,
           contains(lower(c.description), '[' || k.keyword || ']') OR contains(lower(c.description), '[' || k.keyword || ' ') AS named,
           EXISTS (SELECT 1 FROM catalog_links l JOIN words w ON w.id = l.keyword_id
                   WHERE l.card_id = c.id AND w.keyword = k.keyword) AS linked
    FROM catalog_cards c, (SELECT DISTINCT keyword FROM words) k
    WHERE c.description IS NOT NULL
)
SELECT DISTINCT card_id, keyword, CASE WHEN named THEN 'not linked' ELSE 'not in text' END AS problem
FROM judged WHERE named <> linked
