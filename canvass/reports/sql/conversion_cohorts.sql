SELECT date_trunc('week', recommended_on)::DATE AS cohort_week, week_no::INT AS week_no,
       count(*) AS cohort_size, count(*) FILTER (lag // 7 = week_no) AS n_applied,
       count(*) FILTER (lag // 7 <= week_no) / count(*) AS cumulative_rate
FROM (SELECT *, unnest(range(8)) AS week_no FROM lags WHERE lag IS NULL OR lag >= 0)
GROUP BY 1, 2
