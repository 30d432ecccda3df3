WITH numbered AS (
  SELECT export_id, row_number() OVER sheet AS export_no, lead(fetched_at) OVER sheet AS next_at
  FROM valid_exports WINDOW sheet AS (PARTITION BY sheet_id ORDER BY fetched_at, export_id)
), marked AS (
  SELECT *, lag((export_no + 1, sent_by, name, cc)) OVER job
            IS DISTINCT FROM (export_no, sent_by, name, cc) AS begins
  FROM export_entries JOIN numbered USING (export_id)
  WINDOW job AS (PARTITION BY sheet_id, job_global_id ORDER BY export_no)
), versioned AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY sheet_id, job_global_id ORDER BY export_no) AS version
  FROM marked
)
SELECT sheet_id, job_global_id, arg_min(export_id, export_no) AS first_export_id, sent_by, name, cc,
       min(fetched_at) AS valid_from, last(next_at ORDER BY export_no) AS valid_to
FROM versioned GROUP BY sheet_id, job_global_id, version, sent_by, name, cc
