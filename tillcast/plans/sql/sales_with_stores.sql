SELECT *, store_id IN (SELECT store_id FROM store_profiles) AS has_profile FROM $enriched
