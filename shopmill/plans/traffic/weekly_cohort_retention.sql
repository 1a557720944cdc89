WITH active AS (
    SELECT DISTINCT account_id, date_trunc('week', event_ts)::DATE AS week
    FROM activity_log
    WHERE account_id IS NOT NULL AND event_ts IS NOT NULL
), cohorts AS (
    SELECT account_id, min(week) AS cohort_week FROM active GROUP BY account_id
), sizes AS (
    SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later,
       count(*) AS n_active, cohort_size, count(*) / cohort_size AS retention
FROM active
JOIN cohorts USING (account_id)
JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
