WITH kept AS (
  SELECT job_global_id, candidate_id, min(pos) AS place
  FROM candidates ANTI JOIN barred USING (job_global_id, candidate_id)
  GROUP BY job_global_id, candidate_id
  QUALIFY row_number() OVER (PARTITION BY job_global_id ORDER BY place) <= 100
), replies AS (
  SELECT job_global_id, (row_number() OVER (ORDER BY job_pos, place) - 1) * 10000 AS slot,
         n_posts IS NULL OR http_status NOTNULL AS answered,
         coalesce(took_ms, 0) + IF(answered, 10000, 0) AS busy,
         count(*) OVER job AS n_kept
  FROM kept JOIN listed USING (job_global_id) LEFT JOIN hop_chains USING (job_global_id, candidate_id)
  WINDOW job AS (PARTITION BY job_global_id)
  QUALIFY place <= coalesce(min(place) FILTER (NOT answered) OVER job, place)
), timed AS (
  SELECT *, TIMESTAMPTZ '2024-07-01 09:00:00+00'
            + to_milliseconds((earlier + max(slot - earlier) OVER (ORDER BY slot))::BIGINT) AS sent_at
  FROM (SELECT *, sum(busy) OVER (ORDER BY slot) - busy AS earlier FROM replies)
)
SELECT job_global_id,
       CASE WHEN job_global_id NOT IN (FROM job_ids) THEN 'unknown_job'
            WHEN count(candidate_ids) = 0 OR NOT bool_and(answered) THEN 'failed' ELSE 'ok' END
         AS status,
       IF(count(candidate_ids) > 0, coalesce(max(n_kept), 0), NULL) AS n_recommended,
       count(*) FILTER (answered) AS n_recorded,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM worklist
LEFT JOIN (FROM usable_lists SEMI JOIN job_ids USING (job_global_id)) USING (job_global_id)
LEFT JOIN timed USING (job_global_id)
GROUP BY job_global_id
