WITH links AS (
    SELECT 'card_types' AS table_name, card_id, type_id AS dimension_id FROM catalog_links
    UNION ALL SELECT 'card_domains', card_id, domain_id FROM catalog_links
    UNION ALL SELECT 'card_tags', card_id, tag_id FROM catalog_links
    UNION ALL SELECT 'card_keywords', card_id, keyword_id FROM catalog_links
    UNION ALL SELECT 'card_artists', card_id, artist_id FROM catalog_links
), known AS (
    SELECT 'card_types' AS table_name, id FROM catalog_types
    UNION SELECT 'card_domains', id FROM catalog_domains
    UNION SELECT 'card_tags', id FROM catalog_tags
    UNION SELECT 'card_keywords', id FROM catalog_keywords
    UNION SELECT 'card_artists', id FROM catalog_artists
), judged AS (
    SELECT l.table_name, l.card_id, l.dimension_id,
           l.card_id NOT IN (SELECT id FROM catalog_cards) AS card_missing,
           NOT EXISTS (SELECT 1 FROM known k WHERE k.table_name = l.table_name AND k.id = l.dimension_id) AS dimension_missing
    FROM links l WHERE l.dimension_id IS NOT NULL
)
SELECT table_name, card_id, dimension_id, card_missing, dimension_missing, count(*) AS link_rows
FROM judged WHERE card_missing OR dimension_missing
GROUP BY ALL
