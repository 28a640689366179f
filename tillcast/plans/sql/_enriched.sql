-- Every report with its store's attributes.
SELECT d.* EXCLUDE (received_at), p.store_type, p.assortment,
       CASE WHEN NOT isnan(p.competition_distance) THEN p.competition_distance END
           AS competition_distance,
       p.competition_since_month, p.competition_since_year
FROM daily_sales d LEFT JOIN store_profiles p USING (store_id)
