-- One row per branch with the key of its smallest city.
SELECT CAST(('0x' || substr(md5(branch), 1, 15))::UBIGINT AS BIGINT) AS branch_id, branch AS branch_name, CAST(('0x' || substr(md5(city), 1, 15))::UBIGINT AS BIGINT) AS city_id
FROM (SELECT branch, min(city) AS city FROM sales_lines WHERE city IS NOT NULL GROUP BY branch) b
