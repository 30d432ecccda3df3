WITH refs(link, id, found) AS (
  SELECT 'job_applications.job_id', job_id::VARCHAR, job_id IN (SELECT id FROM jobs)
  FROM job_applications
  UNION ALL SELECT 'job_applications.user_id', user_id::VARCHAR, user_id IN (SELECT id FROM users)
  FROM job_applications
  UNION ALL SELECT 'worklist_rows.global_id', global_id, global_id IN (FROM job_ids)
  FROM worklist_rows
  UNION ALL SELECT 'rec_history.job_id', job_id, job_id IN (FROM job_ids)
  FROM rec_history
  UNION ALL SELECT 'scores.job_global_id', job_global_id, job_global_id IN (FROM job_ids)
  FROM scores
  UNION ALL SELECT 'rec_history.candidate_id', candidate_id, candidate_id IN (FROM user_ids)
  FROM rec_history
  UNION ALL SELECT 'scores.candidate_id', candidate_id, candidate_id IN (FROM user_ids)
  FROM scores
  UNION ALL SELECT 'staff.user_global_id', user_global_id, user_global_id IN (FROM user_ids)
  FROM staff
), links AS (
  SELECT unnest(['job_applications.job_id', 'job_applications.user_id', 'worklist_rows.global_id',
                 'rec_history.job_id', 'scores.job_global_id', 'rec_history.candidate_id',
                 'scores.candidate_id', 'staff.user_global_id']) AS link
)
SELECT link, count(refs.link) AS n_rows, count(refs.link) - count(id) AS n_null,
       count(id) FILTER (NOT found) AS n_orphan_rows,
       count(DISTINCT id) FILTER (NOT found) AS n_orphan_ids
FROM links LEFT JOIN refs USING (link) GROUP BY link
