-- (branch, city) line counts for branches reporting several cities.
SELECT branch, city, CAST(count(*) AS BIGINT) AS lines
FROM sales_lines
WHERE branch IN (
    SELECT branch FROM sales_lines WHERE city IS NOT NULL GROUP BY branch HAVING count(DISTINCT city) >= 2
) AND city IS NOT NULL
GROUP BY branch, city
