WITH days AS $trading
SELECT * EXCLUDE (competition_open_time, store_type, assortment) FROM $features
