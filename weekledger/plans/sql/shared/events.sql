-- The first delivery of each event.
SELECT * FROM {{standardised_events}} WHERE delivery_no = 1
