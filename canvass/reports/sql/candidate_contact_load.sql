SELECT candidate_id, count(*) AS n_contacts, count(DISTINCT job_id) AS n_jobs,
       min(recommend_at) AS first_on, max(recommend_at) AS last_on, max(in_week) AS peak_7d,
       first(recommend_at ORDER BY in_week DESC, recommend_at) AS peak_on
FROM (SELECT *, count(*) OVER (PARTITION BY candidate_id ORDER BY recommend_at
                               RANGE INTERVAL 6 DAYS PRECEDING) AS in_week
      FROM (SELECT DISTINCT * FROM rec_history WHERE candidate_id IS NOT NULL))
GROUP BY candidate_id
