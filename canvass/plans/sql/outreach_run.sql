SELECT sheet_id, job_global_id AS job_id, pos, candidate_id, DATE '2024-07-01' AS recommend_at
FROM export_entries JOIN job_ids USING (job_global_id) JOIN attempts USING (job_global_id)
WHERE http_status IS NOT NULL
  AND export_id IN (SELECT first(export_id ORDER BY fetched_at DESC, export_id DESC)
                    FROM sheet_exports GROUP BY sheet_id)
