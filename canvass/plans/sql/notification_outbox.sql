SELECT job_global_id, pos, job_pos, candidate_id AS candidate_ids, sent_by, name, cc, seq, not_before
FROM outbox
