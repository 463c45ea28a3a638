WITH v AS (
  SELECT sku, first, last, updated_jd, price_raw FROM (
    SELECT trim(sku) AS sku, updated_jd, price_raw,
      CASE WHEN effective_jd > 0 AND effective_jd % 1000 > 0 THEN make_date(1900 + effective_jd // 1000, 1, 1) + CAST(effective_jd % 1000 - 1 AS INTEGER) END AS first,
      CASE WHEN expiration_jd > 0 AND expiration_jd % 1000 > 0 THEN make_date(1900 + expiration_jd // 1000, 1, 1) + CAST(expiration_jd % 1000 - 1 AS INTEGER) END AS last
    FROM base_price WHERE price_group = 20316 AND updated_jd <= 122166 AND trim(sku) <> '')
  WHERE first <= last),
edge AS (SELECT sku, first AS day FROM v UNION SELECT sku, last + 1 FROM v),
held AS (
  SELECT e.sku, e.day, v.price_raw,
    row_number() OVER (PARTITION BY e.sku, e.day ORDER BY v.first DESC NULLS LAST, v.updated_jd DESC, v.price_raw) AS place
  FROM edge e LEFT JOIN v ON v.sku = e.sku AND e.day BETWEEN v.first AND v.last),
moved AS (
  SELECT * FROM (SELECT *, lag(price_raw) OVER (PARTITION BY sku ORDER BY day) AS before FROM held WHERE place = 1)
  WHERE price_raw IS DISTINCT FROM before)
SELECT sku, CAST(CAST(price_raw AS DECIMAL(19,0)) * 0.0001 AS DECIMAL(19,4)) AS list_price, day AS first_day, last_day
FROM (SELECT *, lead(day) OVER (PARTITION BY sku ORDER BY day) - 1 AS last_day FROM moved)
WHERE price_raw IS NOT NULL
