SELECT * FROM $codes
