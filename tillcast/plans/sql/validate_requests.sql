SELECT * FROM $requests
