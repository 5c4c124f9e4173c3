-- Stored cards with the names of their set, rarity and linked rows.
WITH links AS (
  SELECT DISTINCT 'types' AS d, card_id, type_id AS id FROM catalog_links WHERE type_id IS NOT NULL
  UNION SELECT 'domains', card_id, domain_id FROM catalog_links WHERE domain_id IS NOT NULL
  UNION SELECT 'artists', card_id, artist_id FROM catalog_links WHERE artist_id IS NOT NULL
  UNION SELECT 'tags', card_id, tag_id FROM catalog_links WHERE tag_id IS NOT NULL
  UNION SELECT 'keywords', card_id, keyword_id FROM catalog_links WHERE keyword_id IS NOT NULL),
names AS (
  SELECT 'types' AS d, id, name FROM catalog_types UNION ALL SELECT 'domains', id, name FROM catalog_domains
  UNION ALL SELECT 'artists', id, name FROM catalog_artists UNION ALL SELECT 'tags', id, name FROM catalog_tags
  UNION ALL SELECT 'keywords', id, name FROM catalog_keywords),
named AS (SELECT d, card_id, list(name ORDER BY id) AS l FROM links JOIN names USING (d, id) WHERE name IS NOT NULL GROUP BY d, card_id)
SELECT c.id AS card_id, s.code AS set_code, s.name AS set_name,
  row_number() OVER (PARTITION BY c.set_id ORDER BY c.collector_number, c.id)::INT AS position, c.riot_id, c.collector_number, c.name, r.name AS rarity,
  (SELECT array_to_string(l, ',') FROM named WHERE d = 'types' AND card_id = c.id) AS type_text,
  (SELECT array_to_string(l, ',') FROM named WHERE d = 'domains' AND card_id = c.id) AS domain_text,
  (SELECT array_to_string(l, ' & ') FROM named WHERE d = 'artists' AND card_id = c.id) AS artist_text,
  c.energy, c.might, c.cost, c.power, c.img, c.thumbnail, c.description, c.flavor_text,
  coalesce((SELECT l FROM named WHERE d = 'tags' AND card_id = c.id), []) AS tags,
  coalesce((SELECT l FROM named WHERE d = 'keywords' AND card_id = c.id), []) AS keywords
FROM catalog_cards c JOIN catalog_sets s ON s.id = c.set_id LEFT JOIN catalog_rarities r ON r.id = c.rarity_id
