SELECT run_id, job_global_id,
       CASE WHEN n_lost > 0 THEN 'failed' WHEN length > n_sends THEN 'stalled' ELSE 'ok' END AS status,
       n_sends, length - n_sends AS n_owed, n_pauses, last_sent_at
FROM (
  SELECT run_id, job_global_id, count(*) AS n_sends, count(*) - count(http_status) AS n_lost,
         greatest(max(pos), max(len(candidate_ids)) FILTER (run_id = 'run-20240701')) AS length,
         count(*) FILTER (gap > 60000000) AS n_pauses, max(sent_at) AS last_sent_at
  FROM (SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at))
                    OVER (PARTITION BY run_id, job_global_id ORDER BY sent_at) AS gap
        FROM sends)
  LEFT JOIN usable_lists USING (job_global_id)
  GROUP BY run_id, job_global_id
)
