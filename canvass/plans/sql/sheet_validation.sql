SELECT export_id, status, missing_columns,
       CASE WHEN status = 'short_row' THEN first_short_row::BIGINT END AS first_short_row,
       CASE WHEN status = 'ok' THEN len(grid) - 1 END AS n_rows,
       CASE WHEN status = 'ok' THEN coalesce(n_entries, 0) END AS n_jobs
FROM checked_exports
LEFT JOIN (SELECT export_id, count(*) AS n_entries FROM export_entries GROUP BY ALL) USING (export_id)
