SELECT * FROM {{days}} WHERE full_date BETWEEN DATE '2024-01-07' AND DATE '2026-02-21'
