SELECT job_global_id, count(*) AS n_sheets, count(DISTINCT lower(trim(sent_by, ' '))) AS n_senders,
       min(sheet_id) AS first_sheet_id
FROM export_entries SEMI JOIN job_ids USING (job_global_id)
WHERE export_id IN (SELECT first(export_id ORDER BY fetched_at DESC, export_id DESC)
                    FROM sheet_exports GROUP BY sheet_id)
GROUP BY job_global_id HAVING count(*) > 1
