WITH open_inv AS (
  SELECT customer_id, COUNT(*) AS open_invoices, SUM(amount_due) AS outstanding FROM clean_invoices
  WHERE payment_status IN ('Overdue', 'Failed') GROUP BY customer_id
), attrs AS (
  SELECT customer_id, MIN(billing_tier) AS billing_tier, MIN(account_status) AS account_status
  FROM clean_customers GROUP BY customer_id
)
SELECT o.customer_id, o.open_invoices, o.outstanding, a.billing_tier, a.account_status
FROM open_inv o LEFT JOIN attrs a ON a.customer_id = o.customer_id
