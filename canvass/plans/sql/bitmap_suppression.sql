SELECT job_global_id, candidate_id, score FROM contactable SEMI JOIN listed USING (job_global_id)
