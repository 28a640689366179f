SELECT * FROM $monthly
