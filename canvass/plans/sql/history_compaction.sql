SELECT job_id, candidate_id, min(recommend_at) AS first_on, max(recommend_at) AS last_on,
       count(*) AS n_rows, count(DISTINCT recommend_at) AS n_days
FROM rec_history WHERE candidate_id IS NOT NULL GROUP BY ALL
