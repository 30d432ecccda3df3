WITH RECURSIVE links AS (
  SELECT job_global_id, other_job_id FROM job_overlaps WHERE n_shared >= 3 AND 5 * n_shared >= n_union
), relatives(job_global_id, relative) AS (
  SELECT job_global_id, job_global_id FROM listed
  UNION
  SELECT r.job_global_id, other_job_id FROM relatives r JOIN links l ON l.job_global_id = r.relative
), reasons AS (
  SELECT job_global_id AS relative, candidate_id,
         EXISTS (FROM applicants a WHERE a = b) AS applied,
         EXISTS (FROM recommended r WHERE r = b) AS recommended,
         candidate_id IN (FROM staff_ids) AS is_staff
  FROM barred b
)
SELECT job_global_id, candidate_id, family_id, bool_or(applied) AS applied,
       bool_or(recommended) AS recommended, bool_or(is_staff) AS is_staff,
       bool_and(relative <> job_global_id) AS inherited
FROM (SELECT *, min(relative) OVER (PARTITION BY job_global_id) AS family_id FROM relatives)
JOIN reasons USING (relative)
GROUP BY job_global_id, candidate_id, family_id
