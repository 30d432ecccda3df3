SELECT run_id, job_global_id, pos, sent_at,
       epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER run AS gap_us
FROM sends WINDOW run AS (PARTITION BY run_id ORDER BY sent_at, job_global_id, pos)
QUALIFY gap_us < 10000000 AND lag(http_status) OVER run IS NOT NULL
