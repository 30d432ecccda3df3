SELECT export_id, job_global_id, job_pos, sent_by, name, cc FROM export_entries
