WITH e AS (
  SELECT p.page_id, p.version, p.createdAt, u.pos, u.x
  FROM price_pages p, unnest(p.products) WITH ORDINALITY AS u(x, pos)),
r AS (
  SELECT x.idProduct AS id_product, version, createdAt,
    CAST(x.trend AS DECIMAL(12,2)) AS trend, CAST(x.avg AS DECIMAL(12,2)) AS avg,
    CAST(x.low AS DECIMAL(12,2)) AS low, CAST(x.avg30 AS DECIMAL(12,2)) AS avg30,
    CAST(x."trend-foil" AS DECIMAL(12,2)) AS trend_foil,
    row_number() OVER (PARTITION BY x.idProduct ORDER BY version DESC, page_id DESC, pos DESC) AS rn
  FROM e WHERE x.idProduct IS NOT NULL)
SELECT id_product, version, strptime(createdAt, '%Y-%m-%dT%H:%M:%S%z') AS created_at, trend, avg, low, avg30, trend_foil
FROM r WHERE rn = 1
