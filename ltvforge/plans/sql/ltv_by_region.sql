WITH {tables_ltv},
living AS (
    SELECT customer_id, CASE WHEN count(DISTINCT city_id) = 1 AND count(city_id) = count(*) THEN min(city_id) END AS city_id
    FROM customers GROUP BY customer_id
),
placed AS (
    SELECT l.ltv, r.region_country AS country, r.region_id, c.city_id
    FROM tables_ltv l LEFT JOIN living USING (customer_id)
    LEFT JOIN cities c ON c.city_id = living.city_id LEFT JOIN regions r ON r.region_id = c.region_id
),
places AS (
    SELECT 'city' AS level, country, region_id, city_id, ltv FROM placed
    UNION ALL SELECT 'region', country, region_id, NULL, ltv FROM placed
    UNION ALL SELECT 'country', country, NULL, NULL, ltv FROM placed
    UNION ALL SELECT 'total', NULL, NULL, NULL, ltv FROM placed
)
SELECT level, country, region_id, city_id, count(*) AS n_customers, sum(ltv) AS total_ltv, avg(ltv) AS mean_ltv
FROM places GROUP BY level, country, region_id, city_id
