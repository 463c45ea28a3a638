SELECT * FROM list_price WHERE expiration_date IS NULL OR expiration_date >= TIMESTAMP '2022-06-15 20:00:00'
