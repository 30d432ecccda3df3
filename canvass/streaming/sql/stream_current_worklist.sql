SELECT sheet_id, job_global_id, export_id, job_pos, sent_by, name, cc FROM current_entries
