WITH firsts AS (
  SELECT job_global_id, candidate_id, min(applied_at) AS applied_at
  FROM applications WHERE applied_at IS NOT NULL GROUP BY ALL
)
SELECT a.*,
       CASE WHEN s.job_global_id = a.job_global_id THEN 'direct'
            WHEN run_id IS NOT NULL THEN 'indirect' ELSE 'organic' END AS channel,
       run_id, s.job_global_id AS touch_job_id, sent_at
FROM firsts a LEFT JOIN (FROM sends WHERE accepted) s
  ON s.candidate_id = a.candidate_id
 AND sent_at < applied_at AND sent_at >= applied_at - INTERVAL 336 HOURS
QUALIFY row_number() OVER (PARTITION BY a.job_global_id, a.candidate_id
                           ORDER BY channel, sent_at DESC, run_id, touch_job_id) = 1
