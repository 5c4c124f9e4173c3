WITH e AS (SELECT DISTINCT ON (seq) * FROM card_edits),
v AS (
  SELECT *, lower(rtrim(riot_id)) AS card_key FROM e
  WHERE NOT (riot_id IS NULL OR name IS NULL OR set_name IS NULL OR rarity IS NULL OR collector_number IS NULL)
    AND length(split_part(riot_id, '-', 1)) <= 8
    AND NOT (coalesce(length(riot_id) > 255, false) OR coalesce(length(name) > 255, false)
      OR coalesce(length(set_name) > 255, false) OR coalesce(length(img) > 255, false)
      OR coalesce(length(thumbnail) > 255, false) OR coalesce(length(rarity) > 32, false)
      OR coalesce(length(description) > 1000, false) OR coalesce(length(flavor_text) > 1000, false)
      OR coalesce(len(list_filter(str_split(type_text, ','), lambda x: length(trim(x)) > 32)) > 0, false)
      OR coalesce(len(list_filter(str_split(domain_text, ','), lambda x: length(trim(x)) > 32)) > 0, false)
      OR coalesce(len(list_filter(tags, lambda x: length(x) > 32)) > 0, false)
      OR coalesce(len(list_filter(keywords, lambda x: length(x) > 32)) > 0, false)
      OR coalesce(len(list_filter(string_split(artist_text, ' & '), lambda x: length(trim(x)) > 255)) > 0, false))
    AND NOT (coalesce(energy NOT BETWEEN -128 AND 127, false) OR coalesce(power NOT BETWEEN -128 AND 127, false)
      OR coalesce(might NOT BETWEEN -128 AND 127, false) OR coalesce(cost NOT BETWEEN -128 AND 127, false)))
SELECT DISTINCT card_key, lower(trim(t)) AS type_name
FROM v, unnest(str_split(type_text, ',')) AS u(t)
WHERE trim(t) <> ''
