SELECT job_global_id, count(s.score) AS n_scored, count(e.score) AS n_eligible,
       count(c.score) AS n_available, least(n_available, 100) AS n_selected,
       ceil(n_available / 100)::BIGINT AS runs_left
FROM listed LEFT JOIN best_scores s USING (job_global_id)
LEFT JOIN eligible e USING (job_global_id, candidate_id)
LEFT JOIN contactable c USING (job_global_id, candidate_id)
GROUP BY job_global_id
