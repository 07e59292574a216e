-- A kept table holds all rows that aren't orphans, repeated keys included.
WITH regions_kept AS (
    SELECT * FROM regions WHERE true
),
cities_kept AS (
    SELECT * FROM cities WHERE (region_id IS NULL OR region_id IN (SELECT region_id FROM regions_kept WHERE region_id IS NOT NULL))
),
customers_kept AS (
    SELECT * FROM customers WHERE true
),
site_visits_kept AS (
    SELECT * FROM site_visits WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers_kept WHERE customer_id IS NOT NULL))
),
order_versions_kept AS (
    SELECT * FROM order_versions WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers_kept WHERE customer_id IS NOT NULL))
),
camera_makers_kept AS (
    SELECT * FROM camera_makers WHERE true
),
camera_models_kept AS (
    SELECT * FROM camera_models WHERE (camera_maker_id IS NULL OR camera_maker_id IN (SELECT camera_maker_id FROM camera_makers_kept WHERE camera_maker_id IS NOT NULL))
),
images_kept AS (
    SELECT * FROM images WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers_kept WHERE customer_id IS NOT NULL)) AND (camera_model_id IS NULL OR camera_model_id IN (SELECT camera_model_id FROM camera_models_kept WHERE camera_model_id IS NOT NULL))
),
report AS (
SELECT 'regions' AS table_name, (SELECT count(*) FROM regions) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT region_id FROM regions_kept)) AS n_kept, (SELECT count(*) FROM regions_kept) AS n_whole
UNION ALL SELECT 'cities' AS table_name, (SELECT count(*) FROM cities) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT city_id FROM cities_kept)) AS n_kept, (SELECT count(*) FROM cities_kept) AS n_whole
UNION ALL SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers_kept)) AS n_kept, (SELECT count(*) FROM customers_kept) AS n_whole
UNION ALL SELECT 'site_visits' AS table_name, (SELECT count(*) FROM site_visits) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT customer_id, visit_time FROM site_visits_kept)) AS n_kept, (SELECT count(*) FROM site_visits_kept) AS n_whole
UNION ALL SELECT 'order_versions' AS table_name, (SELECT count(*) FROM order_versions) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id, version FROM order_versions_kept)) AS n_kept, (SELECT count(*) FROM order_versions_kept) AS n_whole
UNION ALL SELECT 'camera_makers' AS table_name, (SELECT count(*) FROM camera_makers) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT camera_maker_id FROM camera_makers_kept)) AS n_kept, (SELECT count(*) FROM camera_makers_kept) AS n_whole
UNION ALL SELECT 'camera_models' AS table_name, (SELECT count(*) FROM camera_models) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT camera_model_id FROM camera_models_kept)) AS n_kept, (SELECT count(*) FROM camera_models_kept) AS n_whole
UNION ALL SELECT 'images' AS table_name, (SELECT count(*) FROM images) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT image_id FROM images_kept)) AS n_kept, (SELECT count(*) FROM images_kept) AS n_whole
)
SELECT table_name, n_rows, n_kept, n_whole - n_kept AS n_repeated, n_rows - n_whole AS n_orphans FROM report
