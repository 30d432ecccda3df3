SELECT job_id, strftime(recommend_at, '%Y-%m-%d') AS recommend_on, candidate_id,
       to_json(candidate_id)::VARCHAR AS candidate_json
FROM rec_history
