SELECT time_bucket(INTERVAL 15 MINUTES, sent_at) - to_minutes(back) AS window_start,
       count(*) AS n_sends, count(http_status) FILTER (NOT accepted) AS n_rejected,
       count(*) - count(http_status) AS n_lost, (n_rejected + n_lost) / n_sends AS failure_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM sends) GROUP BY window_start
