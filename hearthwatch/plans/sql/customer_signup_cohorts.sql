WITH per AS (
  SELECT customer_id, MIN(signup_date) AS first_signup, MAX(CASE WHEN account_status = 'Active' THEN 1 ELSE 0 END) AS active
  FROM clean_customers GROUP BY customer_id
)
SELECT CAST(date_trunc('month', first_signup) AS DATE) AS cohort_month, COUNT(*) AS customers,
  COUNT(*) FILTER (WHERE active = 1) AS active
FROM per GROUP BY 1 ORDER BY cohort_month
