WITH used AS (
  SELECT user_id, total_payable, date_trunc('month', created_at) AS month,
    min(date_trunc('month', created_at)) OVER (PARTITION BY user_id) AS cohort
  FROM shop_orders WHERE created_at IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM used GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, cohort_size,
  count(DISTINCT user_id) AS customers, count(DISTINCT user_id) / cohort_size AS retention,
  count(*) AS orders, CAST(coalesce(sum(total_payable), 0) AS DECIMAL(28,2)) AS revenue
FROM used JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
