-- Non-null foreign-key values that match no parent key.
SELECT 'cities' AS table_name, 'region_id' AS column_name, CAST(region_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM cities WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM regions WHERE region_id IS NOT NULL)
GROUP BY region_id
UNION ALL
SELECT 'customers', 'city_id', CAST(city_id AS VARCHAR), count(*)
FROM customers WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL)
GROUP BY city_id
UNION ALL
SELECT 'site_visits', 'customer_id', customer_id, count(*)
FROM site_visits
WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'images', 'customer_id', customer_id, count(*)
FROM images WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'order_versions', 'customer_id', customer_id, count(*)
FROM order_versions WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'camera_models', 'camera_maker_id', CAST(camera_maker_id AS VARCHAR), count(*)
FROM camera_models
WHERE camera_maker_id NOT IN (SELECT camera_maker_id FROM camera_makers WHERE camera_maker_id IS NOT NULL)
GROUP BY camera_maker_id
UNION ALL
SELECT 'images', 'camera_model_id', CAST(camera_model_id AS VARCHAR), count(*)
FROM images
WHERE camera_model_id NOT IN (SELECT camera_model_id FROM camera_models WHERE camera_model_id IS NOT NULL)
GROUP BY camera_model_id
