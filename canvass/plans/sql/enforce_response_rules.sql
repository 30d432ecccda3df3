SELECT job_global_id, candidate_id, min(c.pos) AS pos,
       row_number() OVER (PARTITION BY job_global_id ORDER BY min(c.pos))::INT AS new_pos
FROM candidates c
SEMI JOIN job_ids USING (job_global_id)
ANTI JOIN barred USING (job_global_id, candidate_id)
GROUP BY job_global_id, candidate_id
QUALIFY new_pos <= 100
