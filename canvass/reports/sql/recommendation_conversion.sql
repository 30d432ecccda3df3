SELECT job_global_id AS job_id, count(*) AS n_recommended, count(*) FILTER (lag < 0) AS n_prior,
       count(*) FILTER (lag >= 0) AS n_converted,
       n_converted / nullif(n_recommended - n_prior, 0) AS conversion_rate,
       median(lag) FILTER (lag >= 0) AS median_lag
FROM lags GROUP BY job_global_id
