SELECT * FROM quote_line WHERE (updated_jd = 122165 AND updated_time >= 120000) OR updated_jd >= 122166
