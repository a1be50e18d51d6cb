WITH cohorts AS (
    SELECT contract, account, min(week) AS cohort_week, count(*) OVER (PARTITION BY contract, min(week)) AS cohort_size
    FROM legs WHERE is_account GROUP BY contract, account)
SELECT contract, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT account) AS active_accounts, cohort_size, active_accounts / cohort_size AS retention
FROM legs JOIN cohorts USING (contract, account) GROUP BY contract, cohort_week, week, cohort_size
