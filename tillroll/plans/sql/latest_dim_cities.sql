-- Current row of every key of the stored dimension: newest version, then smallest other columns.
SELECT DISTINCT ON (city_id) city_id, city_name, timezone, _version
FROM dwh_dim_cities
ORDER BY city_id, _version DESC, city_name, timezone
