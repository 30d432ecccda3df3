WITH listings AS (
  SELECT export_id, job_global_id,
         100 * (row_number() OVER (PARTITION BY job_global_id ORDER BY fetched_at, export_id) - 1)
           AS n_picked
  FROM export_entries SEMI JOIN job_ids USING (job_global_id)
)
SELECT export_id, job_global_id, (pos - n_picked)::INT AS pos, candidate_id
FROM listings JOIN contactable c USING (job_global_id)
WHERE c.pos > n_picked AND c.pos <= n_picked + 100
