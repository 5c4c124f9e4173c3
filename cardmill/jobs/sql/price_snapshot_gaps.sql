WITH price_times AS (
    SELECT version, min(try_strptime(createdAt, '%Y-%m-%dT%H:%M:%S%z')) AS taken_at FROM price_pages GROUP BY version HAVING taken_at IS NOT NULL
), list_times AS (
    SELECT version, min(try_strptime(createdAt, '%Y-%m-%dT%H:%M:%S%z')) AS taken_at FROM product_pages GROUP BY version HAVING taken_at IS NOT NULL
), snapshots AS (
    SELECT version, row_number() OVER (ORDER BY version) AS place,
           (SELECT max(l.version) FROM list_times l WHERE l.taken_at <= p.taken_at) AS list
    FROM price_times p
), priced AS (
    SELECT DISTINCT version, e.idProduct AS id_product FROM (SELECT version, unnest(products) AS e FROM price_pages)
    WHERE version IN (SELECT version FROM price_times)
), listed AS (
    SELECT DISTINCT version AS list, e.idProduct AS id_product FROM (SELECT version, unnest(products) AS e FROM product_pages)
), missed AS (
    SELECT l.id_product, s.version, s.place FROM snapshots s JOIN listed l USING (list)
    WHERE l.id_product IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM priced p WHERE p.version = s.version AND p.id_product = l.id_product)
      AND s.version > (SELECT min(p.version) FROM priced p WHERE p.id_product = l.id_product)
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY id_product ORDER BY place) AS run FROM missed
)
SELECT id_product, min(version) AS first_version, max(version) AS last_version, count(*) AS missed,
       max(place) = (SELECT max(place) FROM snapshots) AS ongoing
FROM runs GROUP BY id_product, run
