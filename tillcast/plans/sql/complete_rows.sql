SELECT * FROM $enriched WHERE COLUMNS(*) IS NOT NULL
