-- Branch dimension with the smallest city of each branch.
SELECT md5(branch) AS branch_id, branch AS branch_name, md5(city) AS city_id, city AS city_name, '' AS region,
    CAST(1 AS BIGINT) AS _version
FROM (SELECT branch, min(city) AS city FROM sales_lines WHERE city IS NOT NULL GROUP BY branch) b
