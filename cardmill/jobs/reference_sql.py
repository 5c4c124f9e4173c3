"""DuckDB reference SQL for more jobs, composed from shared common table expressions.

Each constant is a complete query over the input tables registered as views
under their own names. ``VALID_EDITS`` defines ``judged`` (every distinct edit
with its first failing rule) and ``v`` (the valid edits with ``card_key``);
``PRICE_ENTRIES`` defines ``res``, one resolved price entry per (version,
product). DuckDB's ``arg_max`` skips NULL arguments, which is the last-non-NULL
policy; ``arg_max_null`` keeps them, which is the last-write policy.
"""

RULE = """
CASE
    WHEN riot_id IS NULL OR name IS NULL OR set_name IS NULL OR rarity IS NULL OR collector_number IS NULL THEN 'null_required'
    WHEN length(split_part(riot_id, '-', 1)) > 8 THEN 'set_code_length'
    WHEN coalesce(length(riot_id) > 255, false) OR coalesce(length(name) > 255, false)
      OR coalesce(length(set_name) > 255, false) OR coalesce(length(img) > 255, false)
      OR coalesce(length(thumbnail) > 255, false) OR coalesce(length(rarity) > 32, false)
      OR coalesce(length(description) > 1000, false) OR coalesce(length(flavor_text) > 1000, false)
      OR coalesce(len(list_filter(str_split(type_text, ','), lambda x: length(trim(x)) > 32)) > 0, false)
      OR coalesce(len(list_filter(str_split(domain_text, ','), lambda x: length(trim(x)) > 32)) > 0, false)
      OR coalesce(len(list_filter(tags, lambda x: length(x) > 32)) > 0, false)
      OR coalesce(len(list_filter(keywords, lambda x: length(x) > 32)) > 0, false)
      OR coalesce(len(list_filter(string_split(artist_text, ' & '), lambda x: length(trim(x)) > 255)) > 0, false)
      THEN 'text_length'
    WHEN coalesce(energy NOT BETWEEN -128 AND 127, false) OR coalesce(power NOT BETWEEN -128 AND 127, false)
      OR coalesce(might NOT BETWEEN -128 AND 127, false) OR coalesce(cost NOT BETWEEN -128 AND 127, false)
      THEN 'stat_range'
  END
"""

VALID_EDITS = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM card_edits),
judged AS (SELECT *, """ + RULE + """ AS rule FROM e),
v AS (SELECT *, lower(rtrim(riot_id)) AS card_key FROM judged WHERE rule IS NULL)
"""

FOLDED = """,
folded AS (
  SELECT card_key, min(seq) AS first_seq,
    arg_max_null(riot_id, seq) AS riot_id, arg_max_null(collector_number, seq) AS collector_number,
    arg_max_null(name, seq) AS name, arg_max_null(rarity, seq) AS rarity,
    arg_max(energy, seq) AS energy, arg_max(might, seq) AS might, arg_max(cost, seq) AS cost,
    arg_max(power, seq) AS power, arg_max(img, seq) AS img, arg_max(thumbnail, seq) AS thumbnail,
    arg_max(description, seq) AS description, arg_max(flavor_text, seq) AS flavor_text
  FROM v GROUP BY card_key)
"""

REJECT_SUMMARY = VALID_EDITS + """
SELECT rule, count(*) AS rejected, count(DISTINCT lower(rtrim(riot_id))) AS cards
FROM judged WHERE rule IS NOT NULL GROUP BY rule
"""

CARDS_FIRST_SEEN_WEEKLY = VALID_EDITS + """
, firsts AS (SELECT card_key, arg_min(edited_at, seq) AS t FROM v GROUP BY card_key)
SELECT CAST(date_trunc('week', CAST(t AS DATE)) AS DATE) AS week_start, count(*) AS new_cards
FROM firsts GROUP BY 1
"""

GET_OR_ADD_RARITY = VALID_EDITS + """
, firsts AS (SELECT lower(rtrim(rarity)) AS k, arg_min(rarity, seq) AS name, min(seq) AS s FROM v GROUP BY 1),
new AS (SELECT * FROM firsts WHERE k NOT IN (SELECT lower(rtrim(name)) FROM catalog_rarities))
SELECT id, sort_order, name FROM catalog_rarities
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM catalog_rarities) + row_number() OVER (ORDER BY s), NULL, name FROM new
"""

ASSIGN_CARD_IDS = VALID_EDITS + """
, firsts AS (SELECT card_key, min(seq) AS first_seq FROM v GROUP BY card_key),
new AS (SELECT * FROM firsts WHERE card_key NOT IN (SELECT lower(rtrim(riot_id)) FROM catalog_cards))
SELECT card_key, first_seq, (SELECT coalesce(max(id), 0) FROM catalog_cards) + row_number() OVER (ORDER BY first_seq) AS id
FROM new
"""

MERGED_CARDS = VALID_EDITS + FOLDED + """,
targets AS (SELECT lower(rtrim(riot_id)) AS k, min(id) AS id FROM catalog_cards GROUP BY 1),
new_ids AS (
  SELECT card_key, (SELECT coalesce(max(id), 0) FROM catalog_cards) + row_number() OVER (ORDER BY first_seq) AS id
  FROM folded WHERE card_key NOT IN (SELECT k FROM targets)),
rar_first AS (SELECT lower(rtrim(rarity)) AS k, arg_min(rarity, seq) AS name, min(seq) AS s FROM v GROUP BY 1),
rarities AS (
  SELECT id, name FROM catalog_rarities
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM catalog_rarities) + row_number() OVER (ORDER BY s), name
  FROM rar_first WHERE k NOT IN (SELECT lower(rtrim(name)) FROM catalog_rarities)),
rarity_ids AS (SELECT lower(rtrim(name)) AS k, min(id) AS id FROM rarities GROUP BY 1),
set_first AS (SELECT lower(rtrim(split_part(riot_id, '-', 1))) AS k, min(seq) AS s FROM v GROUP BY 1),
sets AS (
  SELECT id, code FROM catalog_sets
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM catalog_sets) + row_number() OVER (ORDER BY s), k
  FROM set_first WHERE k NOT IN (SELECT lower(rtrim(code)) FROM catalog_sets)),
set_ids AS (SELECT lower(rtrim(code)) AS k, min(id) AS id FROM sets GROUP BY 1),
merged AS (
  SELECT coalesce(t.id, n.id) AS id, f.riot_id, f.collector_number, f.name, r.id AS rarity_id, s.id AS set_id,
    c.cardmarket_id, coalesce(f.energy, c.energy) AS energy, coalesce(f.might, c.might) AS might,
    coalesce(f.cost, c.cost) AS cost, coalesce(f.power, c.power) AS power, coalesce(f.img, c.img) AS img,
    coalesce(f.thumbnail, c.thumbnail) AS thumbnail, coalesce(f.description, c.description) AS description,
    coalesce(f.flavor_text, c.flavor_text) AS flavor_text
  FROM folded f
  LEFT JOIN targets t ON t.k = f.card_key
  LEFT JOIN new_ids n ON n.card_key = f.card_key
  LEFT JOIN catalog_cards c ON c.id = t.id
  LEFT JOIN rarity_ids r ON r.k = lower(rtrim(f.rarity))
  LEFT JOIN set_ids s ON s.k = lower(rtrim(split_part(f.riot_id, '-', 1))))
"""

INGEST_CARD_EDITS = MERGED_CARDS + """
SELECT * FROM merged
UNION ALL
SELECT id, riot_id, collector_number, name, rarity_id, set_id, cardmarket_id, energy, might, cost, power,
  img, thumbnail, description, flavor_text
FROM catalog_cards WHERE id NOT IN (SELECT id FROM merged)
"""

UPSERT_CARDS = MERGED_CARDS + """
SELECT id, riot_id, collector_number, name, cardmarket_id, energy, might, cost, power, img, thumbnail,
  description, flavor_text FROM merged
"""

LATE_EDITS = VALID_EDITS + """
, w AS (
  SELECT seq, card_key, edited_at,
    max(edited_at) OVER (PARTITION BY card_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM v)
SELECT seq, card_key, edited_at, prior AS prior_max_edited_at,
  CAST(floor((epoch_us(prior) - epoch_us(edited_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM w WHERE edited_at < prior
"""

SET_CARD_DOMAINS = VALID_EDITS + """
SELECT DISTINCT card_key, lower(trim(t)) AS domain_name
FROM v, unnest(str_split(domain_text, ',')) AS u(t) WHERE trim(t) <> ''
"""

ARTIST_TOKENS = """,
tokens AS (
  SELECT v.seq, v.card_key, u.pos, trim(u.t) AS token
  FROM v, unnest(string_split(artist_text, ' & ')) WITH ORDINALITY AS u(t, pos)
  WHERE trim(u.t) <> ''),
firsts AS (SELECT lower(rtrim(token)) AS k, arg_min(token, (seq, pos)) AS name, min((seq, pos)) AS f FROM tokens GROUP BY 1)
"""

SET_CARD_ARTISTS = VALID_EDITS + ARTIST_TOKENS + """
SELECT DISTINCT t.card_key, f.name AS artist_name FROM tokens t JOIN firsts f ON f.k = lower(rtrim(t.token))
"""

GET_OR_ADD_ARTIST = VALID_EDITS + ARTIST_TOKENS + """
SELECT row_number() OVER (ORDER BY f) AS id, name, CAST(NULL AS VARCHAR) AS website FROM firsts
"""

ARTIST_PORTFOLIO = VALID_EDITS + ARTIST_TOKENS + """
, links AS (SELECT DISTINCT t.card_key, lower(rtrim(t.token)) AS k FROM tokens t)
SELECT f.name AS artist_name, count(*) AS cards, count(DISTINCT lower(split_part(l.card_key, '-', 1))) AS sets
FROM links l JOIN firsts f ON f.k = l.k GROUP BY f.name
"""

TAG_ELEMENTS = """,
tag_el AS (
  SELECT v.seq, u.pos, v.card_key, u.t AS element
  FROM v, unnest(v.tags) WITH ORDINALITY AS u(t, pos) WHERE u.t IS NOT NULL)
"""

INSERT_CARD_TAG = VALID_EDITS + TAG_ELEMENTS + """
SELECT seq, CAST(pos AS INTEGER) AS position, card_key, lower(rtrim(element)) AS tag_key,
  row_number() OVER (PARTITION BY card_key, lower(rtrim(element)) ORDER BY seq, pos) = 1 AS got_inserted
FROM tag_el
"""

GET_OR_ADD_TAG = VALID_EDITS + TAG_ELEMENTS + """
, firsts AS (SELECT lower(rtrim(element)) AS k, arg_min(element, (seq, pos)) AS name, min((seq, pos)) AS f FROM tag_el GROUP BY 1)
SELECT row_number() OVER (ORDER BY f) AS id, name FROM firsts
"""

TAG_COOCCURRENCE = VALID_EDITS + TAG_ELEMENTS + """
, links AS (SELECT DISTINCT card_key, lower(rtrim(element)) AS k FROM tag_el WHERE lower(rtrim(element)) <> '')
SELECT a.k AS tag_a, b.k AS tag_b, count(*) AS cards
FROM links a JOIN links b ON a.card_key = b.card_key AND a.k < b.k
GROUP BY 1, 2 HAVING count(*) >= 2
"""

DOMAIN_PAIR_COUNTS = VALID_EDITS + """
, links AS (SELECT DISTINCT card_key, lower(trim(t)) AS k FROM v, unnest(str_split(domain_text, ',')) AS u(t) WHERE trim(t) <> '')
SELECT a.k AS domain_a, b.k AS domain_b, count(*) AS cards
FROM links a JOIN links b ON a.card_key = b.card_key AND a.k < b.k GROUP BY 1, 2
"""

REPRINT_REPORT = VALID_EDITS + FOLDED + """
, keyed AS (SELECT lower(trim(name)) AS name_key, lower(split_part(card_key, '-', 1)) AS set_code FROM folded)
SELECT name_key, count(DISTINCT set_code) AS sets, count(*) AS cards, list_sort(list_distinct(list(set_code))) AS set_codes
FROM keyed GROUP BY name_key HAVING count(DISTINCT set_code) >= 2
"""

SET_DENOMINATOR_CONFLICTS = VALID_EDITS + """
, d AS (
  SELECT seq, lower(split_part(riot_id, '-', 1)) AS set_code,
    CASE WHEN x <> '' AND length(ltrim(x, '0')) <= 5 AND CAST(x AS BIGINT) <= 65535 THEN CAST(x AS INTEGER) END AS den
  FROM (SELECT *, regexp_extract(riot_id, '^[^/]*/([0-9]+)', 1) AS x FROM v))
SELECT set_code, list_sort(list_distinct(list(den))) AS denominators, arg_min(den, seq) AS first_denominator
FROM d WHERE den IS NOT NULL GROUP BY set_code HAVING count(DISTINCT den) >= 2
"""

SET_RARITY_CARDS = VALID_EDITS + FOLDED

PRICE_BODY = """
pe AS (
  SELECT p.page_id, p.version, p.createdAt, u.pos, u.x
  FROM price_pages p, unnest(p.products) WITH ORDINALITY AS u(x, pos)),
ranked AS (
  SELECT version, x.idProduct AS id_product, try_strptime(createdAt, '%Y-%m-%dT%H:%M:%S%z') AS created_at,
    CAST(x.trend AS DECIMAL(12,2)) AS trend, CAST(x.avg AS DECIMAL(12,2)) AS avg,
    CAST(x.low AS DECIMAL(12,2)) AS low, CAST(x.avg30 AS DECIMAL(12,2)) AS avg30,
    CAST(x."trend-foil" AS DECIMAL(12,2)) AS trend_foil,
    row_number() OVER (PARTITION BY version, x.idProduct ORDER BY page_id DESC, pos DESC) AS rn
  FROM pe WHERE x.idProduct IS NOT NULL),
res AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_product ORDER BY version DESC) AS lr FROM res) WHERE lr = 1)
"""
PRICE_ENTRIES = "WITH " + PRICE_BODY

PRODUCT_BODY = """
prod AS (
  SELECT p.page_id, p.version, u.pos, u.x
  FROM product_pages p, unnest(p.products) WITH ORDINALITY AS u(x, pos)),
lp AS (
  SELECT x.idProduct AS id_product, x.name AS name, x.idExpansion AS id_expansion, x.idMetacard AS id_metacard
  FROM (SELECT *, row_number() OVER (PARTITION BY x.idProduct ORDER BY version DESC, page_id DESC, pos DESC) AS rn
        FROM prod WHERE x.idProduct IS NOT NULL) WHERE rn = 1)
"""

ROLLING_TREND_7D = PRICE_ENTRIES + """
SELECT id_product, version, trend,
  avg(CAST(trend AS DOUBLE)) OVER w AS mean_7, CAST(count(trend) OVER w AS INTEGER) AS points
FROM res WHERE trend IS NOT NULL
WINDOW w AS (PARTITION BY id_product ORDER BY version RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

PRICE_ANOMALIES = PRICE_ENTRIES + """
SELECT version, id_product, trend, avg30,
  CASE WHEN trend > avg30 * 3 THEN 'spike' ELSE 'drop' END AS kind
FROM res WHERE trend IS NOT NULL AND avg30 > 0 AND (trend > avg30 * 3 OR trend * 3 < avg30)
"""

CARD_PRICE_HISTORY = PRICE_ENTRIES + """
SELECT c.id AS card_id, r.version, r.id_product, r.trend, r.avg, r.low, r.trend_foil
FROM catalog_cards c JOIN res r ON r.id_product = c.cardmarket_id
"""

SET_MARKET_VALUE = PRICE_ENTRIES + """
, cp AS (SELECT c.set_id, l.trend FROM catalog_cards c LEFT JOIN latest l ON l.id_product = c.cardmarket_id)
SELECT s.id AS set_id, s.code, count(cp.set_id) AS cards_total, count(cp.trend) AS cards_priced,
  CAST(coalesce(sum(cp.trend), 0) AS DECIMAL(12,2)) AS value
FROM catalog_sets s LEFT JOIN cp ON cp.set_id = s.id GROUP BY s.id, s.code
"""

TOP_PRICED_CARDS_PER_SET = PRICE_ENTRIES + """
, cp AS (
  SELECT c.set_id, c.id AS card_id, c.name, l.trend,
    row_number() OVER (PARTITION BY c.set_id ORDER BY l.trend DESC, c.id) AS rank
  FROM catalog_cards c JOIN latest l ON l.id_product = c.cardmarket_id
  WHERE l.trend IS NOT NULL AND c.set_id IN (SELECT id FROM catalog_sets))
SELECT set_id, CAST(rank AS INTEGER) AS rank, card_id, name, trend FROM cp WHERE rank <= 3
"""

DAILY_PRICE_SERIES = PRICE_ENTRIES + """
, priced AS (SELECT id_product, version, trend FROM res WHERE trend IS NOT NULL),
span AS (SELECT id_product, min(version) AS lo, max(version) AS hi FROM priced GROUP BY 1),
versions AS (SELECT DISTINCT version FROM price_pages),
grid AS (SELECT s.id_product, v.version FROM span s JOIN versions v ON v.version BETWEEN s.lo AND s.hi)
SELECT g.id_product, g.version,
  last_value(p.trend IGNORE NULLS) OVER (PARTITION BY g.id_product ORDER BY g.version
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trend,
  p.trend IS NULL AS filled
FROM grid g LEFT JOIN priced p ON p.id_product = g.id_product AND p.version = g.version
"""

SNAPSHOT_COVERAGE = """
WITH listed AS (SELECT DISTINCT version, u.x.idProduct AS id_product FROM price_pages, unnest(products) AS u(x) WHERE u.x.idProduct IS NOT NULL),
versions AS (SELECT version, lag(version) OVER (ORDER BY version) AS prev FROM (SELECT DISTINCT version FROM price_pages)),
counts AS (SELECT version, count(*) AS listed FROM listed GROUP BY 1),
added AS (
  SELECT v.version, count(*) AS added FROM versions v JOIN listed l ON l.version = v.version
  WHERE NOT EXISTS (SELECT 1 FROM listed p WHERE p.version = v.prev AND p.id_product = l.id_product)
  GROUP BY 1),
dropped AS (
  SELECT v.version, count(*) AS dropped FROM versions v JOIN listed p ON p.version = v.prev
  WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.version = v.version AND l.id_product = p.id_product)
  GROUP BY 1)
SELECT v.version, coalesce(c.listed, 0) AS listed, coalesce(d.dropped, 0) AS dropped, coalesce(a.added, 0) AS added
FROM versions v LEFT JOIN counts c USING (version) LEFT JOIN dropped d USING (version) LEFT JOIN added a USING (version)
"""

READ_PRICE_GUIDE = """
SELECT p.page_id, CAST(u.pos AS INTEGER) AS position, p.version,
  try_strptime(p.createdAt, '%Y-%m-%dT%H:%M:%S%z') AS created_at,
  u.x.idProduct AS id_product, u.x.idCategory AS id_category,
  CAST(u.x.avg AS DECIMAL(12,2)) AS avg, CAST(u.x.low AS DECIMAL(12,2)) AS low,
  CAST(u.x.trend AS DECIMAL(12,2)) AS trend, CAST(u.x.avg1 AS DECIMAL(12,2)) AS avg1,
  CAST(u.x.avg7 AS DECIMAL(12,2)) AS avg7, CAST(u.x.avg30 AS DECIMAL(12,2)) AS avg30,
  CAST(u.x."avg-foil" AS DECIMAL(12,2)) AS avg_foil, CAST(u.x."low-foil" AS DECIMAL(12,2)) AS low_foil,
  CAST(u.x."trend-foil" AS DECIMAL(12,2)) AS trend_foil, CAST(u.x."avg1-foil" AS DECIMAL(12,2)) AS avg1_foil,
  CAST(u.x."avg7-foil" AS DECIMAL(12,2)) AS avg7_foil, CAST(u.x."avg30-foil" AS DECIMAL(12,2)) AS avg30_foil
FROM price_pages p, unnest(p.products) WITH ORDINALITY AS u(x, pos)
"""

READ_PRODUCT_CATALOG = """
SELECT p.page_id, CAST(u.pos AS INTEGER) AS position, p.version,
  try_strptime(p.createdAt, '%Y-%m-%dT%H:%M:%S%z') AS created_at,
  u.x.idProduct AS id_product, u.x.name AS name, u.x.idCategory AS id_category,
  u.x.categoryName AS category_name, u.x.idExpansion AS id_expansion, u.x.idMetacard AS id_metacard,
  CASE WHEN regexp_full_match(u.x.dateAdded, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(u.x.dateAdded, '%Y-%m-%d %H:%M:%S') END AS date_added
FROM product_pages p, unnest(p.products) WITH ORDINALITY AS u(x, pos)
"""

ORPHAN_MARKET_IDS = """
WITH listed AS (SELECT u.x.idProduct AS p, u.x.idExpansion AS e FROM product_pages, unnest(products) AS u(x))
SELECT 'cards' AS table_name, id AS row_id, 'cardmarket_id' AS column_name, cardmarket_id AS value
FROM catalog_cards WHERE cardmarket_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM listed WHERE listed.p = catalog_cards.cardmarket_id)
UNION ALL
SELECT 'sets', id, 'cardmarket_id', cardmarket_id
FROM catalog_sets WHERE cardmarket_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM listed WHERE listed.e = catalog_sets.cardmarket_id)
"""

MARKET_DUPLICATE_ENTRIES = """
WITH pr AS (SELECT version, u.x FROM product_pages, unnest(products) AS u(x)),
pc AS (SELECT version, u.x FROM price_pages, unnest(products) AS u(x))
SELECT 'products' AS source, version, x.idProduct AS id_product, count(*) AS copies, count(DISTINCT x) = 1 AS identical
FROM pr WHERE x.idProduct IS NOT NULL GROUP BY version, x.idProduct HAVING count(*) > 1
UNION ALL
SELECT 'prices', version, x.idProduct, count(*), count(DISTINCT x) = 1
FROM pc WHERE x.idProduct IS NOT NULL GROUP BY version, x.idProduct HAVING count(*) > 1
"""

AUDIT_CATALOG = """
SELECT 'cards' AS table_name, 'unique:id' AS rule, CAST(id AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) AS detail FROM catalog_cards WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'cards', 'unique:riot_id', lower(rtrim(riot_id)), CAST(count(*) AS VARCHAR) FROM catalog_cards WHERE riot_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'cards', 'unique:cardmarket_id', CAST(cardmarket_id AS VARCHAR), CAST(count(*) AS VARCHAR) FROM catalog_cards WHERE cardmarket_id IS NOT NULL GROUP BY cardmarket_id HAVING count(*) > 1
UNION ALL SELECT 'sets', 'unique:id', CAST(id AS VARCHAR), CAST(count(*) AS VARCHAR) FROM catalog_sets GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'sets', 'unique:code', lower(rtrim(code)), CAST(count(*) AS VARCHAR) FROM catalog_sets WHERE code IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'sets', 'unique:name', lower(rtrim(name)), CAST(count(*) AS VARCHAR) FROM catalog_sets WHERE name IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'sets', 'unique:cardmarket_id', CAST(cardmarket_id AS VARCHAR), CAST(count(*) AS VARCHAR) FROM catalog_sets WHERE cardmarket_id IS NOT NULL GROUP BY cardmarket_id HAVING count(*) > 1
UNION ALL SELECT 'rarities', 'unique:id', CAST(id AS VARCHAR), CAST(count(*) AS VARCHAR) FROM catalog_rarities GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'rarities', 'unique:name', lower(rtrim(name)), CAST(count(*) AS VARCHAR) FROM catalog_rarities WHERE name IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'rarities', 'unique:sort_order', CAST(sort_order AS VARCHAR), CAST(count(*) AS VARCHAR) FROM catalog_rarities WHERE sort_order IS NOT NULL GROUP BY sort_order HAVING count(*) > 1
UNION ALL SELECT 'cards', 'fk:rarity_id', CAST(id AS VARCHAR), CAST(rarity_id AS VARCHAR) FROM catalog_cards WHERE rarity_id IS NOT NULL AND rarity_id NOT IN (SELECT id FROM catalog_rarities)
UNION ALL SELECT 'cards', 'fk:set_id', CAST(id AS VARCHAR), CAST(set_id AS VARCHAR) FROM catalog_cards WHERE set_id IS NOT NULL AND set_id NOT IN (SELECT id FROM catalog_sets)
UNION ALL SELECT 'cards', 'length:' || c, CAST(id AS VARCHAR), CAST(l AS VARCHAR) FROM (
  SELECT id, 'riot_id' AS c, length(riot_id) AS l FROM catalog_cards WHERE length(riot_id) > 255
  UNION ALL SELECT id, 'name', length(name) FROM catalog_cards WHERE length(name) > 255
  UNION ALL SELECT id, 'img', length(img) FROM catalog_cards WHERE length(img) > 255
  UNION ALL SELECT id, 'thumbnail', length(thumbnail) FROM catalog_cards WHERE length(thumbnail) > 255
  UNION ALL SELECT id, 'description', length(description) FROM catalog_cards WHERE length(description) > 1000
  UNION ALL SELECT id, 'flavor_text', length(flavor_text) FROM catalog_cards WHERE length(flavor_text) > 1000)
UNION ALL SELECT 'cards', 'range:' || c, CAST(id AS VARCHAR), CAST(x AS VARCHAR) FROM (
  SELECT id, 'energy' AS c, energy AS x FROM catalog_cards WHERE energy NOT BETWEEN -128 AND 127
  UNION ALL SELECT id, 'might', might FROM catalog_cards WHERE might NOT BETWEEN -128 AND 127
  UNION ALL SELECT id, 'cost', cost FROM catalog_cards WHERE cost NOT BETWEEN -128 AND 127
  UNION ALL SELECT id, 'power', power FROM catalog_cards WHERE power NOT BETWEEN -128 AND 127)
UNION ALL SELECT 'sets', 'length:' || c, CAST(id AS VARCHAR), CAST(l AS VARCHAR) FROM (
  SELECT id, 'code' AS c, length(code) AS l FROM catalog_sets WHERE length(code) > 8
  UNION ALL SELECT id, 'name', length(name) FROM catalog_sets WHERE length(name) > 255)
UNION ALL SELECT 'sets', 'range:' || c, CAST(id AS VARCHAR), CAST(x AS VARCHAR) FROM (
  SELECT id, 'card_count_denominator' AS c, card_count_denominator AS x FROM catalog_sets WHERE card_count_denominator NOT BETWEEN 0 AND 65535
  UNION ALL SELECT id, 'card_count_total', card_count_total FROM catalog_sets WHERE card_count_total NOT BETWEEN 0 AND 65535)
UNION ALL SELECT 'rarities', 'length:name', CAST(id AS VARCHAR), CAST(length(name) AS VARCHAR) FROM catalog_rarities WHERE length(name) > 32
UNION ALL SELECT 'rarities', 'range:sort_order', CAST(id AS VARCHAR), CAST(sort_order AS VARCHAR) FROM catalog_rarities WHERE sort_order NOT BETWEEN 0 AND 255
"""

CARD_HISTORY = VALID_EDITS + """
, s AS (
  SELECT seq, card_key, riot_id, name, lower(rtrim(rarity)) AS rarity, collector_number,
    last_value(energy IGNORE NULLS) OVER w AS energy, last_value(might IGNORE NULLS) OVER w AS might,
    last_value(cost IGNORE NULLS) OVER w AS cost, last_value(power IGNORE NULLS) OVER w AS power
  FROM v WINDOW w AS (PARTITION BY card_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
c AS (
  SELECT *, row_number() OVER p AS rn, lag(riot_id) OVER p AS p1, lag(name) OVER p AS p2, lag(rarity) OVER p AS p3,
    lag(collector_number) OVER p AS p4, lag(energy) OVER p AS p5, lag(might) OVER p AS p6, lag(cost) OVER p AS p7,
    lag(power) OVER p AS p8
  FROM s WINDOW p AS (PARTITION BY card_key ORDER BY seq)),
periods AS (
  SELECT * FROM c WHERE rn = 1 OR riot_id IS DISTINCT FROM p1 OR name IS DISTINCT FROM p2 OR rarity IS DISTINCT FROM p3
    OR collector_number IS DISTINCT FROM p4 OR energy IS DISTINCT FROM p5 OR might IS DISTINCT FROM p6
    OR cost IS DISTINCT FROM p7 OR power IS DISTINCT FROM p8),
t AS (SELECT *, lead(seq) OVER (PARTITION BY card_key ORDER BY seq) AS to_seq FROM periods)
SELECT card_key, seq AS from_seq, to_seq, riot_id, name, rarity, collector_number, energy, might, cost, power,
  to_seq IS NULL AS is_current
FROM t
"""

CARD_CHANGE_LOG = VALID_EDITS + """
, b AS (
  SELECT seq, card_key, riot_id, collector_number, name, rarity, set_name, energy, might, cost, power, img,
    thumbnail, description, flavor_text,
    lag(riot_id) OVER p AS b_riot_id, lag(collector_number) OVER p AS b_collector_number, lag(name) OVER p AS b_name,
    lag(rarity) OVER p AS b_rarity, lag(set_name) OVER p AS b_set_name,
    last_value(energy IGNORE NULLS) OVER w AS b_energy, last_value(might IGNORE NULLS) OVER w AS b_might,
    last_value(cost IGNORE NULLS) OVER w AS b_cost, last_value(power IGNORE NULLS) OVER w AS b_power,
    last_value(img IGNORE NULLS) OVER w AS b_img, last_value(thumbnail IGNORE NULLS) OVER w AS b_thumbnail,
    last_value(description IGNORE NULLS) OVER w AS b_description,
    last_value(flavor_text IGNORE NULLS) OVER w AS b_flavor_text
  FROM v WINDOW p AS (PARTITION BY card_key ORDER BY seq),
    w AS (PARTITION BY card_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
l AS (
  SELECT seq, card_key, list_sort(list_filter([
    CASE WHEN riot_id IS DISTINCT FROM b_riot_id THEN 'riot_id' END,
    CASE WHEN collector_number IS DISTINCT FROM b_collector_number THEN 'collector_number' END,
    CASE WHEN name IS DISTINCT FROM b_name THEN 'name' END,
    CASE WHEN rarity IS DISTINCT FROM b_rarity THEN 'rarity' END,
    CASE WHEN set_name IS DISTINCT FROM b_set_name THEN 'set_name' END,
    CASE WHEN energy IS NOT NULL AND energy IS DISTINCT FROM b_energy THEN 'energy' END,
    CASE WHEN might IS NOT NULL AND might IS DISTINCT FROM b_might THEN 'might' END,
    CASE WHEN cost IS NOT NULL AND cost IS DISTINCT FROM b_cost THEN 'cost' END,
    CASE WHEN power IS NOT NULL AND power IS DISTINCT FROM b_power THEN 'power' END,
    CASE WHEN img IS NOT NULL AND img IS DISTINCT FROM b_img THEN 'img' END,
    CASE WHEN thumbnail IS NOT NULL AND thumbnail IS DISTINCT FROM b_thumbnail THEN 'thumbnail' END,
    CASE WHEN description IS NOT NULL AND description IS DISTINCT FROM b_description THEN 'description' END,
    CASE WHEN flavor_text IS NOT NULL AND flavor_text IS DISTINCT FROM b_flavor_text THEN 'flavor_text' END
  ], lambda x: x IS NOT NULL)) AS changed
  FROM b)
SELECT seq, card_key, changed FROM l WHERE len(changed) > 0
"""

SETS_AFTER_EDITS = """,
den AS (
  SELECT seq, set_name, lower(rtrim(split_part(riot_id, '-', 1))) AS k, lower(split_part(riot_id, '-', 1)) AS code,
    CASE WHEN x <> '' AND length(ltrim(x, '0')) <= 5 AND CAST(x AS BIGINT) <= 65535 THEN CAST(x AS INTEGER) END AS d
  FROM (SELECT *, regexp_extract(riot_id, '^[^/]*/([0-9]+)', 1) AS x FROM v)),
sfirst AS (
  SELECT k, min(seq) AS s, arg_min(code, seq) AS code, arg_min(set_name, seq) AS name,
    arg_min(d, seq) AS d FROM den GROUP BY k),
stored_keys AS (SELECT lower(rtrim(code)) AS k, min(id) AS id FROM catalog_sets GROUP BY 1),
sets AS (
  SELECT cs.id, cs.code, cs.name, cs.cardmarket_id, cs.release_date,
    coalesce(cs.card_count_denominator, CASE WHEN cs.id = sk.id THEN f.d END) AS card_count_denominator,
    cs.card_count_total
  FROM catalog_sets cs LEFT JOIN stored_keys sk ON sk.k = lower(rtrim(cs.code)) LEFT JOIN sfirst f ON f.k = sk.k
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM catalog_sets) + row_number() OVER (ORDER BY s), code, name,
    CAST(NULL AS BIGINT), CAST(NULL AS DATE), d, CAST(NULL AS INTEGER)
  FROM sfirst WHERE k NOT IN (SELECT k FROM stored_keys)),
set_ids AS (SELECT lower(rtrim(code)) AS k, min(id) AS id FROM sets GROUP BY 1),
members AS (
  SELECT si.id AS set_id, f.collector_number AS n FROM folded f
  JOIN set_ids si ON si.k = lower(rtrim(split_part(f.riot_id, '-', 1)))
  WHERE regexp_full_match(split_part(regexp_extract(f.riot_id, '([^-]*)$', 1), '/', 1), '[0-9]+[aA*]?')),
present AS (
  SELECT DISTINCT s.id AS set_id, m.n FROM sets s JOIN members m ON m.set_id = s.id
  WHERE m.n BETWEEN 1 AND s.card_count_denominator)
"""

GET_OR_ADD_SET = VALID_EDITS + FOLDED + SETS_AFTER_EDITS + """
SELECT * FROM sets
"""

SET_COMPLETENESS = VALID_EDITS + FOLDED + SETS_AFTER_EDITS + """
, pc AS (SELECT set_id, count(*) AS p FROM present GROUP BY 1)
SELECT s.id AS set_id, s.code, s.card_count_denominator AS denominator, coalesce(pc.p, 0) AS present,
  s.card_count_denominator - coalesce(pc.p, 0) AS missing
FROM sets s LEFT JOIN pc ON pc.set_id = s.id WHERE s.card_count_denominator IS NOT NULL
"""

MISSING_COLLECTOR_NUMBERS = VALID_EDITS + FOLDED + SETS_AFTER_EDITS + """
, grid AS (
  SELECT s.id AS set_id, s.code, g.n AS number FROM sets s,
    generate_series(1, CAST(s.card_count_denominator AS BIGINT)) AS g(n)
  WHERE s.card_count_denominator >= 1)
SELECT set_id, code, number FROM grid
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.set_id = grid.set_id AND p.n = grid.number)
"""

LINK_MARKETPLACE = "WITH " + PRICE_BODY + "," + PRODUCT_BODY + """
SELECT c.id AS card_id, c.riot_id, lp.id_product, lp.name AS product_name, lp.id_expansion,
  l.version AS price_version, l.trend, l.avg, l.low, l.trend_foil,
  CASE WHEN s.cardmarket_id IS NULL OR lp.id_expansion IS NULL THEN NULL ELSE s.cardmarket_id <> lp.id_expansion END
    AS expansion_mismatch
FROM catalog_cards c LEFT JOIN lp ON lp.id_product = c.cardmarket_id
LEFT JOIN latest l ON l.id_product = lp.id_product
LEFT JOIN catalog_sets s ON s.id = c.set_id
"""

PRICE_AT_EDIT_TIME = VALID_EDITS + "," + PRICE_BODY + """,
pairs AS (
  SELECT v.seq, c.id AS card_id, c.cardmarket_id AS id_product, v.edited_at
  FROM v JOIN catalog_cards c ON lower(rtrim(c.riot_id)) = v.card_key WHERE c.cardmarket_id IS NOT NULL),
best AS (
  SELECT p.seq, p.card_id, max(r.version) AS price_version FROM pairs p
  LEFT JOIN res r ON r.id_product = p.id_product AND r.created_at <= p.edited_at GROUP BY 1, 2)
SELECT p.seq, p.card_id, p.id_product, b.price_version, r.trend
FROM pairs p JOIN best b ON b.seq = p.seq AND b.card_id = p.card_id
LEFT JOIN res r ON r.id_product = p.id_product AND r.version = b.price_version
"""

PRICE_MOVERS_TOP_K = PRICE_ENTRIES + """,
vers AS (SELECT version, min(try_strptime(createdAt, '%Y-%m-%dT%H:%M:%S%z')) AS ts FROM price_pages GROUP BY version),
nv AS (SELECT max(version) AS v FROM vers),
ov AS (SELECT version FROM vers WHERE ts = (SELECT ts FROM vers WHERE version = (SELECT v FROM nv)) - INTERVAL 7 DAY),
cand AS (
  SELECT n.id_product, o.trend AS old_trend, n.trend AS new_trend,
    CAST(n.trend AS DOUBLE) / CAST(o.trend AS DOUBLE) - 1 AS change_ratio
  FROM res n JOIN res o ON o.id_product = n.id_product
  WHERE n.version = (SELECT v FROM nv) AND o.version IN (SELECT version FROM ov)
    AND n.trend IS NOT NULL AND o.trend > 0)
SELECT CAST(row_number() OVER (ORDER BY change_ratio DESC, id_product) AS INTEGER) AS rank,
  id_product, old_trend, new_trend, change_ratio
FROM cand ORDER BY change_ratio DESC, id_product LIMIT 10
"""

FOIL_PREMIUM_BY_RARITY = PRICE_ENTRIES + """
SELECT lower(rtrim(r.name)) AS rarity, count(*) AS cards,
  avg(CAST(l.trend_foil AS DOUBLE) / CAST(l.trend AS DOUBLE)) AS mean_ratio
FROM catalog_cards c JOIN latest l ON l.id_product = c.cardmarket_id JOIN catalog_rarities r ON r.id = c.rarity_id
WHERE l.trend > 0 AND l.trend_foil IS NOT NULL GROUP BY 1
"""

PRODUCT_LISTING_LAG = """
WITH pr AS (
  SELECT u.x.idExpansion AS e,
    CASE WHEN regexp_full_match(u.x.dateAdded, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(u.x.dateAdded, '%Y-%m-%d %H:%M:%S') END AS d
  FROM product_pages, unnest(products) AS u(x)),
f AS (SELECT e, min(d) AS first_listed FROM pr WHERE d IS NOT NULL GROUP BY e)
SELECT s.id AS set_id, s.release_date, f.first_listed,
  CAST(CAST(f.first_listed AS DATE) - s.release_date AS INTEGER) AS lag_days
FROM catalog_sets s JOIN f ON f.e = s.cardmarket_id WHERE s.release_date IS NOT NULL
"""

INFER_SET_EXPANSION = "WITH " + PRODUCT_BODY + """,
votes AS (
  SELECT c.set_id, lp.id_expansion, count(*) AS n FROM catalog_cards c JOIN lp ON lp.id_product = c.cardmarket_id
  GROUP BY 1, 2),
best AS (
  SELECT set_id, sum(n) OVER (PARTITION BY set_id) AS voters, id_expansion, n,
    row_number() OVER (PARTITION BY set_id ORDER BY n DESC, id_expansion ASC NULLS LAST) AS rn
  FROM votes)
SELECT b.set_id, CAST(b.voters AS BIGINT) AS voters, b.id_expansion AS inferred_expansion, b.n AS votes,
  b.id_expansion = s.cardmarket_id AS agrees
FROM best b JOIN catalog_sets s ON s.id = b.set_id WHERE rn = 1
"""

UNMATCHED_PRODUCTS = "WITH " + PRODUCT_BODY + """,
singles AS (SELECT DISTINCT x.idProduct AS id_product FROM prod WHERE x.idMetacard IS NOT NULL AND x.idProduct IS NOT NULL),
firstv AS (SELECT x.idProduct AS id_product, min(version) AS first_version FROM prod WHERE x.idProduct IS NOT NULL GROUP BY 1)
SELECT lp.id_product, lp.name, lp.id_expansion, f.first_version
FROM lp JOIN firstv f ON f.id_product = lp.id_product
WHERE lp.id_product IN (SELECT id_product FROM singles)
  AND lp.id_product NOT IN (SELECT cardmarket_id FROM catalog_cards WHERE cardmarket_id IS NOT NULL)
"""

EXPANSION_PRICE_INDEX = "WITH " + PRICE_BODY + "," + PRODUCT_BODY + """
SELECT lp.id_expansion, r.version, count(*) AS products, CAST(sum(r.trend) AS DECIMAL(12,2)) AS index_value
FROM res r JOIN lp ON lp.id_product = r.id_product
WHERE lp.id_metacard IS NOT NULL AND r.trend IS NOT NULL GROUP BY 1, 2
"""

MERGE_PRICE_SNAPSHOT = PRICE_ENTRIES + """
SELECT id_product, version, created_at, trend, avg, low, avg30, trend_foil FROM latest
"""

DUPLICATE_CONTENT_DOCS = """
WITH f AS (SELECT doc_id, min(doc_id) OVER (PARTITION BY game, version, lastUpdates, sets) AS same_as FROM content_docs)
SELECT doc_id, same_as FROM f WHERE doc_id > same_as
"""

CONTENT_CARDS = """
cs AS (SELECT d.doc_id, u.sp, u.s FROM content_docs d, unnest(d.sets) WITH ORDINALITY AS u(s, sp)),
cl AS (
  SELECT cs.doc_id, cs.sp, u.cp, cs.s.id AS set_id_text, cs.s.name AS set_name, u.c
  FROM cs, unnest(cs.s.cards) WITH ORDINALITY AS u(c, cp))
"""

READ_CONTENT_FEED = "WITH " + CONTENT_CARDS + """
SELECT row_number() OVER (ORDER BY doc_id, sp, cp) AS seq, doc_id, set_name, c.id AS riot_id,
  c.collectorNumber AS collector_number, c.name AS name, c.rarity AS rarity, c.type AS type_text,
  c.faction AS domain_text, c.art.artist AS artist_text, c.stats.energy AS energy, c.stats.might AS might,
  c.stats.cost AS cost, c.stats.power AS power, c.art.fullURL AS img, c.art.thumbnailURL AS thumbnail,
  c.description AS description, c.flavorText AS flavor_text, c.tags AS tags, c.keywords AS keywords
FROM cl
"""

CONTENT_VERSION_DIFF = "WITH " + CONTENT_CARDS + """,
keyed AS (SELECT doc_id, sp, cp, lower(rtrim(set_id_text)) AS set_key, lower(rtrim(c.id)) AS card_key, c FROM cl),
last AS (SELECT doc_id, set_key, card_key, arg_max(c, (sp, cp)) AS c FROM keyed GROUP BY 1, 2, 3),
carried AS (SELECT DISTINCT doc_id, lower(rtrim(s.id)) AS set_key FROM cs),
chain AS (
  SELECT * FROM (SELECT doc_id, set_key, lag(doc_id) OVER (PARTITION BY set_key ORDER BY doc_id) AS prev_doc_id FROM carried)
  WHERE prev_doc_id IS NOT NULL),
cur AS (SELECT ch.doc_id, ch.prev_doc_id, l.set_key, l.card_key, l.c FROM last l JOIN chain ch ON ch.doc_id = l.doc_id AND ch.set_key = l.set_key),
prv AS (SELECT ch.doc_id, ch.prev_doc_id, l.set_key, l.card_key, l.c AS pc FROM last l JOIN chain ch ON ch.prev_doc_id = l.doc_id AND ch.set_key = l.set_key),
joined AS (
  SELECT coalesce(cur.doc_id, prv.doc_id) AS doc_id, coalesce(cur.prev_doc_id, prv.prev_doc_id) AS prev_doc_id,
    coalesce(cur.set_key, prv.set_key) AS set_key, coalesce(cur.card_key, prv.card_key) AS card_key,
    cur.c, prv.pc, cur.doc_id IS NOT NULL AS in_cur, prv.doc_id IS NOT NULL AS in_prev
  FROM cur FULL OUTER JOIN prv ON cur.doc_id = prv.doc_id AND cur.set_key = prv.set_key AND cur.card_key = prv.card_key)
SELECT doc_id, prev_doc_id, set_key AS set_code, card_key,
  CASE WHEN NOT in_prev THEN 'added' WHEN NOT in_cur THEN 'removed' ELSE 'changed' END AS change
FROM joined WHERE NOT in_prev OR NOT in_cur OR c IS DISTINCT FROM pc
"""

CONTENT_VS_CATALOG_DIFF = "WITH " + CONTENT_CARDS + """,
content AS (SELECT lower(rtrim(c.id)) AS card_key, arg_max(c, (doc_id, sp, cp)) AS c FROM cl GROUP BY 1),
stored AS (
  SELECT lower(rtrim(riot_id)) AS card_key,
    arg_min({'id': id, 'name': name, 'collector_number': collector_number, 'energy': energy, 'might': might,
             'cost': cost, 'power': power, 'img': img, 'thumbnail': thumbnail, 'description': description,
             'flavor_text': flavor_text}, id) AS s
  FROM catalog_cards GROUP BY 1),
j AS (
  SELECT coalesce(content.card_key, stored.card_key) AS card_key, content.card_key IS NOT NULL AS in_c,
    stored.card_key IS NOT NULL AS in_s, content.c, stored.s
  FROM content FULL OUTER JOIN stored ON content.card_key = stored.card_key),
d AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN c.name IS DISTINCT FROM s.name THEN 'name' END,
    CASE WHEN c.collectorNumber IS DISTINCT FROM s.collector_number THEN 'collector_number' END,
    CASE WHEN c.stats.energy IS DISTINCT FROM s.energy THEN 'energy' END,
    CASE WHEN c.stats.might IS DISTINCT FROM s.might THEN 'might' END,
    CASE WHEN c.stats.cost IS DISTINCT FROM s.cost THEN 'cost' END,
    CASE WHEN c.stats.power IS DISTINCT FROM s.power THEN 'power' END,
    CASE WHEN c.art.fullURL IS DISTINCT FROM s.img THEN 'img' END,
    CASE WHEN c.art.thumbnailURL IS DISTINCT FROM s.thumbnail THEN 'thumbnail' END,
    CASE WHEN c.description IS DISTINCT FROM s.description THEN 'description' END,
    CASE WHEN c.flavorText IS DISTINCT FROM s.flavor_text THEN 'flavor_text' END
  ], lambda x: x IS NOT NULL)) AS diffs FROM j)
SELECT card_key, CASE WHEN NOT in_s THEN 'new' WHEN NOT in_c THEN 'missing' ELSE 'changed' END AS status,
  s.id AS stored_id, CASE WHEN in_s AND in_c THEN diffs ELSE CAST([] AS VARCHAR[]) END AS changed
FROM d WHERE NOT in_s OR NOT in_c OR len(diffs) > 0
"""

PRESETS = """
p AS (SELECT *, lower(rtrim(name)) AS k FROM dim_presets),
lastp AS (
  SELECT dimension, k, min(preset_id) AS first, arg_max(name, preset_id) AS name,
    arg_max_null(sort_order, preset_id) AS sort_order, arg_max_null(shorthand, preset_id) AS shorthand,
    arg_max_null(rules_entry, preset_id) AS rules_entry, arg_max_null(formatting, preset_id) AS formatting,
    arg_max_null(color, preset_id) AS color, arg_max_null(rules_description, preset_id) AS rules_description,
    arg_max_null(card_description, preset_id) AS card_description
  FROM p GROUP BY dimension, k),
rk AS (SELECT lower(rtrim(name)) AS k, min(id) AS id FROM catalog_rarities GROUP BY 1),
touched_r AS (
  SELECT rk.id, l.name, l.sort_order FROM lastp l JOIN rk ON rk.k = l.k WHERE l.dimension = 'rarities'
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM catalog_rarities) + row_number() OVER (ORDER BY l.first), l.name, l.sort_order
  FROM lastp l WHERE l.dimension = 'rarities' AND l.k NOT IN (SELECT k FROM rk)),
rarities AS (
  SELECT id, name, sort_order FROM catalog_rarities WHERE id NOT IN (SELECT id FROM touched_r)
  UNION ALL SELECT id, name, sort_order FROM touched_r),
others AS (SELECT row_number() OVER (PARTITION BY dimension ORDER BY first) AS id, * FROM lastp WHERE dimension <> 'rarities')
"""

BOOTSTRAP_CATALOG = "WITH " + PRESETS + """
SELECT 'rarities' AS dimension, CAST(id AS BIGINT) AS id, name, sort_order, CAST(NULL AS VARCHAR) AS shorthand,
  CAST(NULL AS VARCHAR) AS rules_entry, CAST(NULL AS VARCHAR) AS formatting, CAST(NULL AS VARCHAR) AS color,
  CAST(NULL AS VARCHAR) AS rules_description, CAST(NULL AS VARCHAR) AS card_description FROM rarities
UNION ALL
SELECT dimension, id, name,
  CASE WHEN dimension IN ('types', 'domains') THEN sort_order END,
  CASE WHEN dimension = 'domains' THEN shorthand END,
  CASE WHEN dimension = 'keywords' THEN rules_entry END, CASE WHEN dimension = 'keywords' THEN formatting END,
  CASE WHEN dimension = 'keywords' THEN color END, CASE WHEN dimension = 'keywords' THEN rules_description END,
  CASE WHEN dimension = 'keywords' THEN card_description END
FROM others WHERE dimension IN ('types', 'domains', 'keywords')
"""

UPSERT_DIMENSION = "WITH " + PRESETS + """
SELECT CAST(id AS BIGINT) AS id, sort_order, name FROM touched_r
"""

LIST_TOKENS = """,
type_tok AS (
  SELECT v.seq, u.pos, v.card_key, lower(trim(u.t)) AS token
  FROM v, unnest(str_split(v.type_text, ',')) WITH ORDINALITY AS u(t, pos) WHERE trim(u.t) <> ''),
dom_tok AS (
  SELECT v.seq, u.pos, v.card_key, lower(trim(u.t)) AS token
  FROM v, unnest(str_split(v.domain_text, ',')) WITH ORDINALITY AS u(t, pos) WHERE trim(u.t) <> ''),
kw_el AS (
  SELECT v.seq, u.pos, v.card_key, u.t AS token
  FROM v, unnest(v.keywords) WITH ORDINALITY AS u(t, pos) WHERE u.t IS NOT NULL AND u.t <> '')
"""


def _resolved(dimension: str, tokens: str, columns: str) -> str:
    return VALID_EDITS + "," + PRESETS + LIST_TOKENS + f""",
base AS (SELECT id, name, {columns} FROM others WHERE dimension = '{dimension}'),
firsts AS (SELECT lower(rtrim(token)) AS k, arg_min(token, (seq, pos)) AS name, min((seq, pos)) AS f FROM {tokens} GROUP BY 1),
added AS (
  SELECT (SELECT coalesce(max(id), 0) FROM base) + row_number() OVER (ORDER BY f) AS id, name
  FROM firsts WHERE k NOT IN (SELECT lower(rtrim(name)) FROM base)),
resolved AS (SELECT id, name, {columns} FROM base UNION ALL SELECT id, name, {', '.join('NULL' for _ in columns.split(','))} FROM added)
"""


GET_OR_ADD_TYPE = _resolved("types", "type_tok", "sort_order") + """
SELECT CAST(id AS BIGINT) AS id, name, sort_order FROM resolved
"""

GET_OR_ADD_DOMAIN = _resolved("domains", "dom_tok", "sort_order, shorthand") + """
SELECT CAST(id AS BIGINT) AS id, name, sort_order, shorthand FROM resolved
"""

KEYWORD_LINKS = _resolved("keywords", "kw_el", "rules_entry") + """,
kid AS (SELECT lower(rtrim(name)) AS k, min(id) AS id FROM resolved GROUP BY 1),
links AS (
  SELECT DISTINCT e.card_key, kid.id AS keyword_id, r.name AS keyword_name
  FROM kw_el e JOIN kid ON kid.k = lower(rtrim(e.token)) JOIN resolved r ON r.id = kid.id)
"""

LINK_CARD_KEYWORDS = KEYWORD_LINKS + """
SELECT card_key, CAST(keyword_id AS BIGINT) AS keyword_id, keyword_name FROM links
"""

KEYWORD_USAGE_BY_SET = KEYWORD_LINKS + """
SELECT lower(split_part(card_key, '-', 1)) AS set_code, keyword_name, count(DISTINCT card_key) AS cards
FROM links GROUP BY 1, 2
"""

MISSING_SORT_ORDER = _resolved("types", "type_tok", "sort_order") + """,
types_after AS (SELECT * FROM resolved),
dom_base AS (SELECT id, name, sort_order FROM others WHERE dimension = 'domains'),
dom_firsts AS (SELECT lower(rtrim(token)) AS k, arg_min(token, (seq, pos)) AS name, min((seq, pos)) AS f FROM dom_tok GROUP BY 1),
dom_after AS (
  SELECT id, name, sort_order FROM dom_base
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM dom_base) + row_number() OVER (ORDER BY f), name, NULL
  FROM dom_firsts WHERE k NOT IN (SELECT lower(rtrim(name)) FROM dom_base)),
rar_first AS (SELECT lower(rtrim(rarity)) AS k, arg_min(rarity, seq) AS name, min(seq) AS s FROM v GROUP BY 1),
rar_after AS (
  SELECT id, name, sort_order FROM catalog_rarities
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM catalog_rarities) + row_number() OVER (ORDER BY s), name, NULL
  FROM rar_first WHERE k NOT IN (SELECT lower(rtrim(name)) FROM catalog_rarities))
SELECT 'types' AS dimension, CAST(id AS BIGINT) AS id, name FROM types_after WHERE sort_order IS NULL
UNION ALL SELECT 'domains', CAST(id AS BIGINT), name FROM dom_after WHERE sort_order IS NULL
UNION ALL SELECT 'rarities', CAST(id AS BIGINT), name FROM rar_after WHERE sort_order IS NULL
"""

SPELLING_CONFLICTS = VALID_EDITS + ARTIST_TOKENS + TAG_ELEMENTS + """,
names AS (
  SELECT 'rarities' AS dimension, seq, 0 AS pos, rarity AS token FROM v
  UNION ALL SELECT 'artists', seq, pos, token FROM tokens
  UNION ALL SELECT 'tags', seq, pos, element FROM tag_el)
SELECT dimension, lower(rtrim(token)) AS key, list_sort(list(DISTINCT token)) AS spellings,
  arg_min(token, (seq, pos)) AS first_spelling
FROM names GROUP BY 1, 2 HAVING count(DISTINCT token) >= 2
"""

WRITE_CATALOG = """
SELECT 'metadata' AS table_name, CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'rarities', count(*) FROM catalog_rarities
UNION ALL SELECT 'sets', count(*) FROM catalog_sets
UNION ALL SELECT 'cards', count(*) FROM catalog_cards
UNION ALL SELECT t, 0 FROM (VALUES ('domains'), ('card_domains'), ('types'), ('card_types'), ('tags'), ('card_tags'),
  ('keywords'), ('card_keywords'), ('artists'), ('card_artists')) AS x(t)
"""

LOAD_MARKET_SNAPSHOTS = """
WITH pe AS (
  SELECT p.page_id, p.version, p.createdAt, u.pos, u.x
  FROM price_pages p, unnest(p.products) WITH ORDINALITY AS u(x, pos)),
consistent AS (SELECT version FROM price_pages GROUP BY version HAVING count(DISTINCT createdAt) = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY version, x.idProduct ORDER BY page_id DESC, pos DESC) AS rn
  FROM pe WHERE x.idProduct IS NOT NULL)
SELECT version, try_strptime(createdAt, '%Y-%m-%dT%H:%M:%S%z') AS created_at,
  CAST(try_strptime(createdAt, '%Y-%m-%dT%H:%M:%S%z') AS DATE) AS snapshot_date,
  x.idProduct AS id_product, x.idCategory AS id_category,
  CAST(x.avg AS DECIMAL(12,2)) AS avg, CAST(x.low AS DECIMAL(12,2)) AS low, CAST(x.trend AS DECIMAL(12,2)) AS trend,
  CAST(x.avg1 AS DECIMAL(12,2)) AS avg1, CAST(x.avg7 AS DECIMAL(12,2)) AS avg7, CAST(x.avg30 AS DECIMAL(12,2)) AS avg30,
  CAST(x."avg-foil" AS DECIMAL(12,2)) AS avg_foil, CAST(x."low-foil" AS DECIMAL(12,2)) AS low_foil,
  CAST(x."trend-foil" AS DECIMAL(12,2)) AS trend_foil, CAST(x."avg1-foil" AS DECIMAL(12,2)) AS avg1_foil,
  CAST(x."avg7-foil" AS DECIMAL(12,2)) AS avg7_foil, CAST(x."avg30-foil" AS DECIMAL(12,2)) AS avg30_foil
FROM ranked WHERE rn = 1 AND version IN (SELECT version FROM consistent)
"""

STREAM_PRICE_GUIDES = PRICE_ENTRIES + """
SELECT id_product, version, trend, avg, low, trend_foil FROM latest
"""

INGEST_CONTENT_DOCS = "WITH " + CONTENT_CARDS + """,
feed AS (
  SELECT row_number() OVER (ORDER BY doc_id, sp, cp) AS seq, set_name, c.id AS riot_id,
    c.collectorNumber AS collector_number, c.name AS name, c.rarity AS rarity, c.type AS type_text,
    c.faction AS domain_text, c.art.artist AS artist_text, c.stats.energy AS energy, c.stats.might AS might,
    c.stats.cost AS cost, c.stats.power AS power, c.art.fullURL AS img, c.art.thumbnailURL AS thumbnail,
    c.description AS description, c.flavorText AS flavor_text, c.tags AS tags, c.keywords AS keywords
  FROM cl),
judged AS (SELECT *, """ + RULE + """ AS rule FROM feed),
v AS (SELECT *, lower(rtrim(riot_id)) AS card_key FROM judged WHERE rule IS NULL)""" + FOLDED + ARTIST_TOKENS + """,
types AS (
  SELECT card_key, list_sort(list(DISTINCT lower(trim(t)))) AS types
  FROM v, unnest(str_split(type_text, ',')) AS u(t) WHERE trim(t) <> '' GROUP BY 1),
domains AS (
  SELECT card_key, list_sort(list(DISTINCT lower(trim(t)))) AS domains
  FROM v, unnest(str_split(domain_text, ',')) AS u(t) WHERE trim(t) <> '' GROUP BY 1),
artists AS (
  SELECT t.card_key, list_sort(list(DISTINCT f.name)) AS artists
  FROM tokens t JOIN firsts f ON f.k = lower(rtrim(t.token)) GROUP BY 1),
tags AS (
  SELECT card_key, list_sort(list(DISTINCT lower(trim(t)))) AS tags
  FROM v, unnest(tags) AS u(t) WHERE t IS NOT NULL AND lower(trim(t)) <> '' GROUP BY 1),
keywords AS (
  SELECT card_key, list_sort(list(DISTINCT lower(trim(t)))) AS keywords
  FROM v, unnest(keywords) AS u(t) WHERE t IS NOT NULL AND lower(trim(t)) <> '' GROUP BY 1)
SELECT f.riot_id, lower(split_part(f.riot_id, '-', 1)) AS set_code, f.collector_number, f.name,
  lower(rtrim(f.rarity)) AS rarity, f.energy, f.might, f.cost, f.power, f.img, f.thumbnail, f.description,
  f.flavor_text, coalesce(ty.types, CAST([] AS VARCHAR[])) AS types, coalesce(d.domains, CAST([] AS VARCHAR[])) AS domains,
  coalesce(a.artists, CAST([] AS VARCHAR[])) AS artists, coalesce(tg.tags, CAST([] AS VARCHAR[])) AS tags,
  coalesce(k.keywords, CAST([] AS VARCHAR[])) AS keywords
FROM folded f LEFT JOIN types ty USING (card_key) LEFT JOIN domains d USING (card_key)
LEFT JOIN artists a USING (card_key) LEFT JOIN tags tg USING (card_key) LEFT JOIN keywords k USING (card_key)
"""

PRINTING_CLUSTERS = """
WITH RECURSIVE
cards AS (SELECT id, cardmarket_id, lower(trim(name)) AS nk FROM catalog_cards),
meta AS (
  SELECT DISTINCT u.x.idProduct AS p, u.x.idMetacard AS m FROM product_pages, unnest(products) AS u(x)
  WHERE u.x.idMetacard IS NOT NULL AND u.x.idProduct IS NOT NULL),
cm AS (SELECT c.id, m.m FROM cards c JOIN meta m ON m.p = c.cardmarket_id),
edges AS (
  SELECT a.id AS src, b.id AS dst FROM cards a JOIN cards b ON a.cardmarket_id = b.cardmarket_id
  UNION SELECT a.id, b.id FROM cards a JOIN cards b ON a.nk = b.nk
  UNION SELECT a.id, b.id FROM cm a JOIN cm b ON a.m = b.m),
reach(node, comp) AS (
  SELECT id, id FROM cards
  UNION
  SELECT e.dst, r.comp FROM reach r JOIN edges e ON e.src = r.node),
lab AS (SELECT node, min(comp) AS c FROM reach GROUP BY node)
SELECT node AS card_id, c AS cluster_id, count(*) OVER (PARTITION BY c) AS size FROM lab
"""

ARTIST_COLLAB_COMPONENTS = "WITH RECURSIVE" + VALID_EDITS.split("WITH", 1)[1] + ARTIST_TOKENS + """,
nodes AS (SELECT DISTINCT lower(rtrim(token)) AS node FROM tokens),
edges AS (
  SELECT DISTINCT lower(rtrim(a.token)) AS src, lower(rtrim(b.token)) AS dst
  FROM tokens a JOIN tokens b ON a.seq = b.seq),
reach(node, comp) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.dst, r.comp FROM reach r JOIN edges e ON e.src = r.node),
lab AS (SELECT node, min(comp) AS c FROM reach GROUP BY node)
SELECT node AS artist_key, c AS component, count(*) OVER (PARTITION BY c) AS size FROM lab
"""

def _differences(table: str, after: str, columns: str) -> str:
    """Rows of ``catalog_<table>`` that the query ``after`` adds or changes, with the columns that differ."""
    unequal = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(columns.split()))
    return f"""SELECT '{table}' AS table_name, id, change, CASE WHEN change = 'changed' THEN differing ELSE [] END AS changed_columns FROM (
  SELECT coalesce(a.id, b.id) AS id, list_filter([{unequal}], lambda x: x IS NOT NULL) AS differing,
    CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' WHEN len(differing) > 0 THEN 'changed' END AS change
  FROM catalog_{table} a FULL JOIN ({after}) b ON a.id = b.id) WHERE change IS NOT NULL"""


CATALOG_FOLDER_DIFF = " UNION ALL ".join((
    _differences("cards", INGEST_CARD_EDITS, "riot_id collector_number name rarity_id set_id cardmarket_id energy might cost power img thumbnail "
                 "description flavor_text"),
    _differences("sets", GET_OR_ADD_SET, "code name cardmarket_id release_date card_count_denominator card_count_total"),
    _differences("rarities", GET_OR_ADD_RARITY, "sort_order name"),
))

def _ids_by_key(table: str, key: str, theirs: str) -> str:
    """Ids of ``catalog_<table>`` by key, with new ones for the keys that only the column ``theirs`` of ``other`` has."""
    return f"""known_{table} AS (SELECT lower(rtrim({key})) AS k, min(id) AS id FROM catalog_{table} GROUP BY 1),
{table} AS (SELECT * FROM known_{table} UNION ALL
  SELECT k, (SELECT coalesce(max(id), 0) FROM catalog_{table}) + row_number() OVER (ORDER BY k)
  FROM (SELECT DISTINCT {theirs} AS k FROM other) o WHERE NOT EXISTS (FROM known_{table} t WHERE t.k = o.k))"""


MERGE_CATALOGS = f"""
WITH other AS (SELECT *, lower(rtrim(riot_id)) AS card_key, rtrim(set_code) AS set_key FROM ({INGEST_CONTENT_DOCS})),
{_ids_by_key("cards", "riot_id", "card_key")},
{_ids_by_key("sets", "code", "set_key")},
{_ids_by_key("rarities", "name", "rarity")},
moved AS (
  SELECT c.id, o.*, r.id AS rarity_id, s.id AS set_id
  FROM other o JOIN cards c ON c.k = o.card_key JOIN rarities r ON r.k = o.rarity JOIN sets s ON s.k = o.set_key)
SELECT coalesce(n.id, c.id) AS id, coalesce(n.riot_id, c.riot_id), coalesce(n.collector_number, c.collector_number), coalesce(n.name, c.name),
  coalesce(n.rarity_id, c.rarity_id), coalesce(n.set_id, c.set_id), c.cardmarket_id, coalesce(n.energy, c.energy), coalesce(n.might, c.might),
  coalesce(n.cost, c.cost), coalesce(n.power, c.power), coalesce(n.img, c.img), coalesce(n.thumbnail, c.thumbnail),
  coalesce(n.description, c.description), coalesce(n.flavor_text, c.flavor_text)
FROM catalog_cards c FULL JOIN moved n ON n.id = c.id
"""

REFERENCE_SQL = {
    "merge_catalogs": MERGE_CATALOGS,
    "catalog_folder_diff": CATALOG_FOLDER_DIFF,
    "printing_clusters": PRINTING_CLUSTERS,
    "artist_collab_components": ARTIST_COLLAB_COMPONENTS,
    "stream_card_edits": INGEST_CARD_EDITS,
    "stream_price_guides": STREAM_PRICE_GUIDES,
    "load_market_snapshots": LOAD_MARKET_SNAPSHOTS,
    "ingest_content_docs": INGEST_CONTENT_DOCS,
    "stream_content_docs": INGEST_CONTENT_DOCS,
    "get_or_add_set": GET_OR_ADD_SET,
    "link_marketplace": LINK_MARKETPLACE,
    "price_at_edit_time": PRICE_AT_EDIT_TIME,
    "price_movers_top_k": PRICE_MOVERS_TOP_K,
    "foil_premium_by_rarity": FOIL_PREMIUM_BY_RARITY,
    "product_listing_lag": PRODUCT_LISTING_LAG,
    "infer_set_expansion": INFER_SET_EXPANSION,
    "unmatched_products": UNMATCHED_PRODUCTS,
    "expansion_price_index": EXPANSION_PRICE_INDEX,
    "merge_price_snapshot": MERGE_PRICE_SNAPSHOT,
    "duplicate_content_docs": DUPLICATE_CONTENT_DOCS,
    "read_content_feed": READ_CONTENT_FEED,
    "content_version_diff": CONTENT_VERSION_DIFF,
    "content_vs_catalog_diff": CONTENT_VS_CATALOG_DIFF,
    "bootstrap_catalog": BOOTSTRAP_CATALOG,
    "upsert_dimension": UPSERT_DIMENSION,
    "get_or_add_type": GET_OR_ADD_TYPE,
    "get_or_add_domain": GET_OR_ADD_DOMAIN,
    "link_card_keywords": LINK_CARD_KEYWORDS,
    "missing_sort_order": MISSING_SORT_ORDER,
    "reject_summary": REJECT_SUMMARY,
    "get_or_add_rarity": GET_OR_ADD_RARITY,
    "assign_card_ids": ASSIGN_CARD_IDS,
    "ingest_card_edits": INGEST_CARD_EDITS,
    "upsert_cards": UPSERT_CARDS,
    "set_card_domains": SET_CARD_DOMAINS,
    "set_card_artists": SET_CARD_ARTISTS,
    "get_or_add_artist": GET_OR_ADD_ARTIST,
    "insert_card_tag": INSERT_CARD_TAG,
    "get_or_add_tag": GET_OR_ADD_TAG,
    "rolling_trend_7d": ROLLING_TREND_7D,
    "price_anomalies": PRICE_ANOMALIES,
    "card_price_history": CARD_PRICE_HISTORY,
    "set_market_value": SET_MARKET_VALUE,
    "top_priced_cards_per_set": TOP_PRICED_CARDS_PER_SET,
    "daily_price_series": DAILY_PRICE_SERIES,
    "snapshot_coverage": SNAPSHOT_COVERAGE,
    "read_price_guide": READ_PRICE_GUIDE,
    "read_product_catalog": READ_PRODUCT_CATALOG,
    "orphan_market_ids": ORPHAN_MARKET_IDS,
    "market_duplicate_entries": MARKET_DUPLICATE_ENTRIES,
}
