-- The code of each store type and assortment that occurs on a trading day.
WITH labelled AS (SELECT * FROM $trading LEFT JOIN store_profiles USING (store_id))
SELECT attribute, label,
       CAST(row_number() OVER (PARTITION BY attribute ORDER BY label) - 1 AS INT) AS code,
       count(*) AS row_count
FROM (SELECT 'store_type' AS attribute, coalesce(store_type, 'nan') AS label FROM labelled
      UNION ALL
      SELECT 'assortment', coalesce(assortment, 'nan') FROM labelled)
GROUP BY attribute, label
