WITH all_rows(table_name, content, stored) AS (
  SELECT 'jobs', to_json(t), global_id IS NOT NULL FROM jobs t
  UNION ALL SELECT 'users', to_json(t), global_id IS NOT NULL FROM users t
  UNION ALL SELECT 'job_applications', to_json(t), job_id IS NOT NULL AND user_id IS NOT NULL
            FROM job_applications t
  UNION ALL SELECT 'rec_history', to_json(t), candidate_id IS NOT NULL FROM rec_history t
  UNION ALL SELECT 'staff', to_json(t), user_global_id IS NOT NULL FROM staff t
)
SELECT table_name, count(stored) AS n_read, count(*) FILTER (NOT stored) AS n_rejected,
       count(*) FILTER (stored) AS n_stored, count(DISTINCT content) FILTER (stored) AS n_distinct
FROM (SELECT unnest(['jobs', 'users', 'job_applications', 'rec_history', 'staff']) AS table_name)
LEFT JOIN all_rows USING (table_name) GROUP BY table_name
