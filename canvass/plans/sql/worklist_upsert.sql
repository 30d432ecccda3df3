WITH source AS (
  SELECT * FROM current_entries
  QUALIFY row_number() OVER (PARTITION BY job_global_id ORDER BY fetched_at DESC, export_id DESC) = 1
)
SELECT job_global_id, coalesce(s.sent_by, t.sent_by) AS sent_by, coalesce(s.name, t.name) AS name,
       coalesce(s.cc, t.cc) AS cc,
       CASE WHEN t.job_pos IS NULL THEN 'inserted' WHEN s.job_pos IS NULL THEN 'kept'
            WHEN s.sent_by = t.sent_by AND s.name = t.name AND s.cc = t.cc THEN 'unchanged'
            ELSE 'updated' END AS action
FROM worklist t FULL JOIN source s USING (job_global_id)
