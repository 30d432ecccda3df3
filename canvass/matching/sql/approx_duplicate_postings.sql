SELECT job_global_id AS job_a, other_job_id AS job_b, n_shared / n_union AS similarity
FROM job_overlaps
WHERE job_a < job_b AND 2 * n_shared >= n_union
  AND job_a IN (SELECT job_global_id FROM job_sizes WHERE n >= 5)
  AND job_b IN (SELECT job_global_id FROM job_sizes WHERE n >= 5)
