SELECT candidate_id, count(*) FILTER (source = 'history') AS n_history,
       count(*) FILTER (source = 'receipts') AS n_receipts,
       count(*) FILTER (source = 'scores') AS n_scores
FROM (SELECT candidate_id, 'history' AS source FROM rec_history
      UNION ALL SELECT candidate_id, 'receipts' FROM receipts
      UNION ALL SELECT candidate_id, 'scores' FROM scores)
ANTI JOIN user_ids USING (candidate_id)
WHERE candidate_id IS NOT NULL GROUP BY candidate_id
