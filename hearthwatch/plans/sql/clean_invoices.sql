SELECT * FROM clean_invoices
