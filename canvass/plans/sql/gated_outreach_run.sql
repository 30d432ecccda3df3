WITH per_job AS (
  SELECT job_global_id, any_value(len(candidate_ids)) AS n_listed, count(pos) AS n_barred
  FROM usable_lists
  LEFT JOIN (FROM candidates SEMI JOIN barred USING (job_global_id, candidate_id))
    USING (job_global_id)
  GROUP BY ALL
), per_sheet AS (
  SELECT sheet_id, count(job_global_id) AS n_jobs, n_jobs - count(n_listed) AS n_failed,
         coalesce(sum(n_listed), 0)::BIGINT AS n_staged,
         coalesce(sum(n_barred), 0)::BIGINT AS n_barred
  FROM valid_exports
  LEFT JOIN (FROM export_entries SEMI JOIN job_ids USING (job_global_id)) USING (export_id, sheet_id)
  LEFT JOIN per_job USING (job_global_id)
  WHERE export_id IN (SELECT first(export_id ORDER BY fetched_at DESC, export_id DESC)
                      FROM sheet_exports GROUP BY sheet_id)
  GROUP BY sheet_id
)
SELECT *, n_barred = 0 AS released, IF(released, n_staged, 0) AS n_sent FROM per_sheet
