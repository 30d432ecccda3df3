WITH sent AS (
  SELECT job_global_id AS job_id, run_date AS recommend_at, candidate_id, count(*) AS n
  FROM sends WHERE http_status IS NOT NULL GROUP BY ALL
), recorded AS (
  SELECT job_id, recommend_at, candidate_id, count(*) AS n FROM rec_history
  WHERE candidate_id IS NOT NULL AND recommend_at >= (SELECT min(run_date) FROM sends) GROUP BY ALL
)
SELECT job_id, recommend_at, candidate_id, coalesce(sent.n, 0) AS n_sent,
       coalesce(recorded.n, 0) AS n_recorded,
       CASE WHEN n_sent > n_recorded THEN 'unrecorded' ELSE 'unsent' END AS finding
FROM sent FULL JOIN recorded USING (job_id, recommend_at, candidate_id)
WHERE n_sent <> n_recorded
