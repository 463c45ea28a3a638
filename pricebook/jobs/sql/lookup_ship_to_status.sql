SELECT s.st, trim(a.address_type) AS status FROM ship_to s JOIN address_book a ON a.address = s.st
