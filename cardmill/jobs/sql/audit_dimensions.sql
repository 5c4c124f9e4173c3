SELECT 'types' AS table_name, 'required:name' AS rule, id::VARCHAR AS key, NULL::VARCHAR AS detail FROM catalog_types WHERE name IS NULL
UNION ALL SELECT 'types', 'unique:name', lower(rtrim(name::VARCHAR, ' ')), count(*)::VARCHAR FROM catalog_types WHERE name IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'types', 'unique:sort_order', lower(rtrim(sort_order::VARCHAR, ' ')), count(*)::VARCHAR FROM catalog_types WHERE sort_order IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'types', 'length:name', id::VARCHAR, length(name)::VARCHAR FROM catalog_types WHERE length(name) > 32
UNION ALL SELECT 'types', 'range:sort_order', id::VARCHAR, sort_order::VARCHAR FROM catalog_types WHERE sort_order NOT BETWEEN 0 AND 255
UNION ALL SELECT 'domains' AS table_name, 'required:name' AS rule, id::VARCHAR AS key, NULL::VARCHAR AS detail FROM catalog_domains WHERE name IS NULL
UNION ALL SELECT 'domains', 'unique:name', lower(rtrim(name::VARCHAR, ' ')), count(*)::VARCHAR FROM catalog_domains WHERE name IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'domains', 'unique:sort_order', lower(rtrim(sort_order::VARCHAR, ' ')), count(*)::VARCHAR FROM catalog_domains WHERE sort_order IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'domains', 'unique:shorthand', lower(rtrim(shorthand::VARCHAR, ' ')), count(*)::VARCHAR FROM catalog_domains WHERE shorthand IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'domains', 'length:name', id::VARCHAR, length(name)::VARCHAR FROM catalog_domains WHERE length(name) > 32
UNION ALL SELECT 'domains', 'length:shorthand', id::VARCHAR, length(shorthand)::VARCHAR FROM catalog_domains WHERE length(shorthand) > 8
UNION ALL SELECT 'domains', 'range:sort_order', id::VARCHAR, sort_order::VARCHAR FROM catalog_domains WHERE sort_order NOT BETWEEN 0 AND 255
UNION ALL SELECT 'tags' AS table_name, 'required:name' AS rule, id::VARCHAR AS key, NULL::VARCHAR AS detail FROM catalog_tags WHERE name IS NULL
UNION ALL SELECT 'tags', 'unique:name', lower(rtrim(name::VARCHAR, ' ')), count(*)::VARCHAR FROM catalog_tags WHERE name IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'tags', 'length:name', id::VARCHAR, length(name)::VARCHAR FROM catalog_tags WHERE length(name) > 32
UNION ALL SELECT 'keywords' AS table_name, 'required:name' AS rule, id::VARCHAR AS key, NULL::VARCHAR AS detail FROM catalog_keywords WHERE name IS NULL
UNION ALL SELECT 'keywords', 'unique:name', lower(rtrim(name::VARCHAR, ' ')), count(*)::VARCHAR FROM catalog_keywords WHERE name IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'keywords', 'unique:rules_entry', lower(rtrim(rules_entry::VARCHAR, ' ')), count(*)::VARCHAR FROM catalog_keywords WHERE rules_entry IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'keywords', 'unique:formatting', lower(rtrim(formatting::VARCHAR, ' ')), count(*)::VARCHAR FROM catalog_keywords WHERE formatting IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'keywords', 'length:name', id::VARCHAR, length(name)::VARCHAR FROM catalog_keywords WHERE length(name) > 32
UNION ALL SELECT 'keywords', 'length:rules_entry', id::VARCHAR, length(rules_entry)::VARCHAR FROM catalog_keywords WHERE length(rules_entry) > 32
UNION ALL SELECT 'keywords', 'length:formatting', id::VARCHAR, length(formatting)::VARCHAR FROM catalog_keywords WHERE length(formatting) > 32
UNION ALL SELECT 'keywords', 'length:color', id::VARCHAR, length(color)::VARCHAR FROM catalog_keywords WHERE length(color) > 8
UNION ALL SELECT 'keywords', 'length:rules_description', id::VARCHAR, length(rules_description)::VARCHAR FROM catalog_keywords WHERE length(rules_description) > 1000
UNION ALL SELECT 'keywords', 'length:card_description', id::VARCHAR, length(card_description)::VARCHAR FROM catalog_keywords WHERE length(card_description) > 1000
UNION ALL SELECT 'artists' AS table_name, 'required:name' AS rule, id::VARCHAR AS key, NULL::VARCHAR AS detail FROM catalog_artists WHERE name IS NULL
UNION ALL SELECT 'artists', 'unique:name', lower(rtrim(name::VARCHAR, ' ')), count(*)::VARCHAR FROM catalog_artists WHERE name IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'artists', 'unique:website', lower(rtrim(website::VARCHAR, ' ')), count(*)::VARCHAR FROM catalog_artists WHERE website IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'artists', 'length:name', id::VARCHAR, length(name)::VARCHAR FROM catalog_artists WHERE length(name) > 255
UNION ALL SELECT 'artists', 'length:website', id::VARCHAR, length(website)::VARCHAR FROM catalog_artists WHERE length(website) > 255
UNION ALL SELECT 'card_types', 'unique:pair', card_id || ',' || type_id, count(*)::VARCHAR FROM catalog_links WHERE type_id IS NOT NULL GROUP BY card_id, type_id HAVING count(*) > 1
UNION ALL SELECT 'card_domains', 'unique:pair', card_id || ',' || domain_id, count(*)::VARCHAR FROM catalog_links WHERE domain_id IS NOT NULL GROUP BY card_id, domain_id HAVING count(*) > 1
UNION ALL SELECT 'card_tags', 'unique:pair', card_id || ',' || tag_id, count(*)::VARCHAR FROM catalog_links WHERE tag_id IS NOT NULL GROUP BY card_id, tag_id HAVING count(*) > 1
UNION ALL SELECT 'card_keywords', 'unique:pair', card_id || ',' || keyword_id, count(*)::VARCHAR FROM catalog_links WHERE keyword_id IS NOT NULL GROUP BY card_id, keyword_id HAVING count(*) > 1
UNION ALL SELECT 'card_artists', 'unique:pair', card_id || ',' || artist_id, count(*)::VARCHAR FROM catalog_links WHERE artist_id IS NOT NULL GROUP BY card_id, artist_id HAVING count(*) > 1
