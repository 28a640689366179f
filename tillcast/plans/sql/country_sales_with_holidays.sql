SELECT * FROM $holiday_join
