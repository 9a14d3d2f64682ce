SELECT payment_status, COUNT(*) AS invoices, COUNT(*) FILTER (WHERE amount_due IS NULL) AS unreadable_amounts,
  SUM(amount_due) AS amount_due
FROM clean_invoices GROUP BY payment_status ORDER BY invoices DESC, payment_status ASC NULLS LAST
