WITH days AS $trading
SELECT * FROM $features
