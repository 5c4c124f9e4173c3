-- Cards stored twice become one; cards without a rarity or set are left out.
SELECT min(id) AS id, arg_max_null(riot_id, id) AS riot_id, arg_max_null(collector_number, id) AS collector_number,
  arg_max_null(name, id) AS name, arg_max_null(rarity_id, id) AS rarity_id, arg_max_null(set_id, id) AS set_id,
  arg_min_null(cardmarket_id, id) AS cardmarket_id, arg_max(energy, id) AS energy, arg_max(might, id) AS might,
  arg_max(cost, id) AS cost, arg_max(power, id) AS power, arg_max(img, id) AS img, arg_max(thumbnail, id) AS thumbnail,
  arg_max(description, id) AS description, arg_max(flavor_text, id) AS flavor_text
FROM catalog_cards
GROUP BY lower(rtrim(riot_id, ' '))
HAVING arg_max_null(rarity_id, id) IN (SELECT id FROM catalog_rarities) AND arg_max_null(set_id, id) IN (SELECT id FROM catalog_sets)
