SELECT job_global_id, pos, candidate_id AS candidate_ids, sent_by, name, cc FROM outbox
