SELECT job_global_id, pos, candidate_id, score
FROM contactable SEMI JOIN listed USING (job_global_id) WHERE pos <= 100
