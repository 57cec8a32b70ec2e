SELECT * FROM stock WHERE insertion_date IS NULL OR insertion_date <= TIMESTAMP '2024-03-08 17:00:00'
