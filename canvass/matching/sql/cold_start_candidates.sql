WITH titles AS (
  SELECT global_id AS job_global_id,
         trim(regexp_replace(lower(first(title ORDER BY id)), '[ \t-\r]+', ' ', 'g'), ' ') AS loose
  FROM jobs GROUP BY global_id
), supported AS (
  SELECT cold.job_global_id, candidate_id, count(*) AS support
  FROM (FROM titles SEMI JOIN listed USING (job_global_id)
        ANTI JOIN applicants USING (job_global_id)) cold
  JOIN (FROM titles JOIN applicants USING (job_global_id)) USING (loose)
  WHERE loose <> '' GROUP BY ALL
)
SELECT job_global_id,
       row_number() OVER (PARTITION BY job_global_id ORDER BY support DESC, candidate_id)::INT AS pos,
       candidate_id, support
FROM supported ANTI JOIN barred USING (job_global_id, candidate_id) QUALIFY pos <= 100
