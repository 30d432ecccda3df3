WITH pool AS (
  FROM best_scores ANTI JOIN staff_ids USING (candidate_id)
  LEFT JOIN lags USING (job_global_id, candidate_id)
  LEFT JOIN (SELECT job_global_id, candidate_id,
                    make_timestamp(min(epoch_us(applied_at)))::DATE AS applied_on
             FROM applications GROUP BY ALL) USING (job_global_id, candidate_id)
)
SELECT n.job_global_id, n.candidate_id, n.recommended_on, coalesce(n.lag < 14, false) AS converted,
       c.candidate_id AS control_id, abs(n.score - c.score) AS score_gap,
       CASE WHEN control_id NOTNULL THEN coalesce(c.applied_on - n.recommended_on < 14, false) END
         AS control_converted
FROM (FROM pool WHERE recommended_on <= DATE '2024-06-17' AND coalesce(lag, 0) >= 0) n
LEFT JOIN (FROM pool WHERE recommended_on IS NULL) c
  ON c.job_global_id = n.job_global_id AND coalesce(c.applied_on, 'infinity') >= n.recommended_on
QUALIFY row_number() OVER (PARTITION BY n.job_global_id, n.candidate_id
                           ORDER BY score_gap, control_id) = 1
