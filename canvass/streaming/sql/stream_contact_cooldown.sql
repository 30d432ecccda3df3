WITH RECURSIVE answered AS (
  SELECT candidate_id, sent_at FROM sends WHERE http_status IS NOT NULL
), waits(candidate_id, wait_ends) AS (
  SELECT candidate_id, min(sent_at) + INTERVAL 168 HOURS FROM answered GROUP BY candidate_id
  UNION ALL
  SELECT candidate_id, min(sent_at) + INTERVAL 168 HOURS
  FROM waits JOIN answered USING (candidate_id) WHERE sent_at >= wait_ends GROUP BY candidate_id
)
SELECT candidate_id, count(*) AS n_allowed, any_value(n_sends) - count(*) AS n_held,
       max(wait_ends) AS next_allowed_at
FROM waits JOIN (SELECT candidate_id, count(*) AS n_sends FROM answered GROUP BY ALL) USING (candidate_id)
GROUP BY candidate_id
