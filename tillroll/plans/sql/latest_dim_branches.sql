-- Current row of every key of the stored dimension: newest version, then smallest other columns.
SELECT DISTINCT ON (branch_id) branch_id, branch_name, city_id, city_name, region, _version
FROM dwh_dim_branches
ORDER BY branch_id, _version DESC, branch_name, city_id, city_name, region
