WITH RECURSIVE links AS (
  SELECT job_global_id, other_job_id FROM job_overlaps WHERE n_shared >= 3 AND 5 * n_shared >= n_union
), reachable(origin, job_global_id) AS (
  SELECT job_global_id, job_global_id FROM job_ids
  UNION
  SELECT origin, other_job_id FROM reachable JOIN links USING (job_global_id)
)
SELECT job_global_id, min(origin) AS family_id, count(*) AS family_size FROM reachable GROUP BY ALL
