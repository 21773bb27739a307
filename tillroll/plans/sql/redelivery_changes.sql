WITH deliveries AS (
  SELECT batch_id, received_at, lag(received_at) OVER (PARTITION BY batch_id ORDER BY received_at) AS previous_at
  FROM (SELECT DISTINCT batch_id, received_at FROM sales_feed)
), lines AS (
  SELECT DISTINCT * FROM sales_feed
), newer AS (
  SELECT d.previous_at, l.* FROM deliveries d JOIN lines l USING (batch_id, received_at) WHERE d.previous_at IS NOT NULL
), older AS (
  SELECT d.received_at AS later_at, l.* FROM deliveries d JOIN lines l
    ON l.batch_id = d.batch_id AND l.received_at = d.previous_at
), cells AS (
  SELECT n.batch_id, n.received_at, n.previous_at, n.line_no, unnest([
      {'name': 'invoice_id', 'old': o.invoice_id, 'new': n.invoice_id},
      {'name': 'branch', 'old': o.branch, 'new': n.branch},
      {'name': 'city', 'old': o.city, 'new': n.city},
      {'name': 'customer_type', 'old': o.customer_type, 'new': n.customer_type},
      {'name': 'gender', 'old': o.gender, 'new': n.gender},
      {'name': 'product_line', 'old': o.product_line, 'new': n.product_line},
      {'name': 'unit_price', 'old': o.unit_price, 'new': n.unit_price},
      {'name': 'quantity', 'old': o.quantity, 'new': n.quantity},
      {'name': 'tax_5percent', 'old': o.tax_5percent, 'new': n.tax_5percent},
      {'name': 'total', 'old': o.total, 'new': n.total},
      {'name': 'date', 'old': o.date, 'new': n.date},
      {'name': 'time', 'old': o.time, 'new': n.time},
      {'name': 'payment', 'old': o.payment, 'new': n.payment},
      {'name': 'cogs', 'old': o.cogs, 'new': n.cogs},
      {'name': 'gross_margin_percent', 'old': o.gross_margin_percent, 'new': n.gross_margin_percent},
      {'name': 'gross_income', 'old': o.gross_income, 'new': n.gross_income},
      {'name': 'rating', 'old': o.rating, 'new': n.rating}
  ]) AS cell
  FROM newer n JOIN older o ON o.batch_id = n.batch_id AND o.later_at = n.received_at AND o.line_no = n.line_no
)
SELECT batch_id, received_at, previous_at, line_no, 'changed' AS change, cell.name AS column_name,
  cell.old AS old_value, cell.new AS new_value
FROM cells WHERE cell.old IS DISTINCT FROM cell.new
UNION ALL
SELECT n.batch_id, n.received_at, n.previous_at, n.line_no, 'added', NULL, NULL, NULL
FROM newer n LEFT JOIN older o ON o.batch_id = n.batch_id AND o.later_at = n.received_at AND o.line_no = n.line_no
WHERE o.line_no IS NULL
UNION ALL
SELECT o.batch_id, o.later_at, o.received_at, o.line_no, 'removed', NULL, NULL, NULL
FROM older o LEFT JOIN newer n ON o.batch_id = n.batch_id AND o.later_at = n.received_at AND o.line_no = n.line_no
WHERE n.line_no IS NULL
