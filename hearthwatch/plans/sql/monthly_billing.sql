SELECT CAST(date_trunc('month', billing_period_start) AS DATE) AS billing_month, COUNT(*) AS invoices,
  SUM(amount_due) AS billed, SUM(amount_due) FILTER (WHERE payment_status IS DISTINCT FROM 'Paid') AS unpaid
FROM clean_invoices GROUP BY 1 ORDER BY billing_month ASC NULLS LAST
