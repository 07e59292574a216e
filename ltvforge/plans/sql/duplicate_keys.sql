-- Primary keys that repeat or have a null part, per normalized table.
SELECT 'regions' AS table_name, coalesce(CAST(region_id AS VARCHAR), '') AS key_value, count(*) AS row_count,
    count(DISTINCT row(region_id, region_id_short_name, region_name, region_country)) AS distinct_rows
FROM regions GROUP BY 2 HAVING count(*) > 1 OR bool_or(region_id IS NULL)
UNION ALL
SELECT 'cities', coalesce(CAST(city_id AS VARCHAR), ''), count(*), count(DISTINCT row(city_id, city_name, region_id))
FROM cities GROUP BY 2 HAVING count(*) > 1 OR bool_or(city_id IS NULL)
UNION ALL
SELECT 'customers', coalesce(customer_id, ''), count(*),
    count(DISTINCT row(customer_id, created_at, updated_at, last_name, city_id))
FROM customers GROUP BY 2 HAVING count(*) > 1 OR bool_or(customer_id IS NULL)
UNION ALL
SELECT 'site_visits',
    coalesce(customer_id, '') || '|' || coalesce(strftime(timezone('UTC', visit_time), '%Y-%m-%dT%H:%M:%S.%fZ'), ''),
    count(*), count(DISTINCT row(customer_id, visit_time, page_id, tags))
FROM site_visits GROUP BY 2 HAVING count(*) > 1 OR bool_or(customer_id IS NULL OR visit_time IS NULL)
UNION ALL
SELECT 'camera_makers', coalesce(CAST(camera_maker_id AS VARCHAR), ''), count(*),
    count(DISTINCT row(camera_maker_id, camera_maker_name))
FROM camera_makers GROUP BY 2 HAVING count(*) > 1 OR bool_or(camera_maker_id IS NULL)
UNION ALL
SELECT 'camera_models', coalesce(CAST(camera_model_id AS VARCHAR), ''), count(*),
    count(DISTINCT row(camera_model_id, camera_maker_id, camera_model_name))
FROM camera_models GROUP BY 2 HAVING count(*) > 1 OR bool_or(camera_model_id IS NULL)
UNION ALL
SELECT 'images', coalesce(image_id, ''), count(*), count(DISTINCT row(image_id, customer_id, upload_time, camera_model_id))
FROM images GROUP BY 2 HAVING count(*) > 1 OR bool_or(image_id IS NULL)
UNION ALL
SELECT 'order_versions', coalesce(order_id, '') || '|' || coalesce(CAST(version AS VARCHAR), ''), count(*),
    count(DISTINCT row(order_id, version, order_time, customer_id, amount))
FROM order_versions GROUP BY 2 HAVING count(*) > 1 OR bool_or(order_id IS NULL OR version IS NULL)
