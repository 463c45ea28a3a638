SELECT quote_type, quote_number, effective_jd, expiration_jd, updated_jd, updated_time,
  CASE WHEN effective_jd > 0 AND effective_jd % 1000 > 0 THEN make_timestamp(1900 + effective_jd // 1000, 1, 1, 0, 0, 0) + to_days(CAST(effective_jd % 1000 - 1 AS INTEGER)) END AS effective_date, CASE WHEN expiration_jd > 0 AND expiration_jd % 1000 > 0 THEN make_timestamp(1900 + expiration_jd // 1000, 1, 1, 23, 59, 59) + to_days(CAST(expiration_jd % 1000 - 1 AS INTEGER)) END AS expiration_date,
  CASE WHEN updated_jd > 0 AND updated_jd % 1000 > 0 AND updated_time >= 0 AND updated_time // 10000 <= 23 AND (updated_time // 100) % 100 <= 59 AND updated_time % 100 <= 59 THEN make_timestamp(1900 + updated_jd // 1000, 1, 1, updated_time // 10000, (updated_time // 100) % 100, updated_time % 100) + to_days(CAST(updated_jd % 1000 - 1 AS INTEGER)) END AS updated_at
FROM quote_line
