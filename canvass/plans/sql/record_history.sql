SELECT job_id, recommend_at, candidate_id FROM rec_history
UNION ALL
(SELECT job_global_id, run_date, candidate_id FROM sends WHERE http_status IS NOT NULL
 EXCEPT ALL
 SELECT job_id, recommend_at, candidate_id FROM rec_history)
