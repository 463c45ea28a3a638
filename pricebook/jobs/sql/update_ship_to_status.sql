WITH
s1 AS (SELECT s.st, CASE WHEN a.address IS NOT NULL THEN trim(a.address_type) ELSE s.status END AS status,
              s.updated_by, CASE WHEN a.address IS NOT NULL THEN TIMESTAMP '2022-06-15 20:00:00' ELSE s.updated_date END AS updated_date
       FROM ship_to s LEFT JOIN address_book a ON a.address = s.st)
SELECT * FROM s1
