WITH replies AS (
  SELECT job_global_id, pos, candidate_id, seq, not_before, coalesce(n_posts, 1) AS posts, error,
         coalesce(took_ms, 0) AS took, IF(n_posts IS NULL, 200, http_status) AS status
  FROM outbox LEFT JOIN hop_chains USING (job_global_id, candidate_id)
  QUALIFY pos <= coalesce(min(pos) FILTER (status IS NULL) OVER (PARTITION BY job_global_id), pos)
), queued AS (
  SELECT *, took + IF(status IS NULL, 0, 10000) AS busy,
         sum(busy) OVER (ORDER BY seq) - busy AS busy_before
  FROM replies
), timed AS (
  SELECT seq, posts, error, took, status,
         (busy_before + max(seq * 10000 - busy_before) OVER (ORDER BY seq) - seq * 10000)::BIGINT
           AS delay_ms
  FROM queued
)
SELECT job_global_id, pos, candidate_id, seq, not_before,
       CASE WHEN posts IS NULL THEN 'abandoned' WHEN status IS NULL THEN 'lost' ELSE 'answered' END
         AS outcome,
       coalesce(posts, 0) AS n_posts, status AS http_status, error,
       not_before + to_milliseconds(delay_ms) AS started_at,
       started_at + to_milliseconds(took) AS ended_at, delay_ms
FROM outbox LEFT JOIN timed USING (seq)
