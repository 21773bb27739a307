-- One row per distinct gender with its integer hash key.
SELECT CAST(('0x' || substr(md5(gender), 1, 15))::UBIGINT AS BIGINT) AS gender_id, gender AS gender_name
FROM (SELECT DISTINCT gender FROM sales_lines WHERE gender IS NOT NULL) v
