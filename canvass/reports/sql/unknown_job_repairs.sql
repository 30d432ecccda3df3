WITH cleaned AS (
  SELECT global_id, translate(regexp_replace(global_id, '[\p{Z}\t-\r\x{85}]', '', 'g'),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS clean
  FROM (SELECT global_id FROM jobs UNION SELECT global_id FROM worklist_rows)
), typed AS (
  SELECT * FROM worklist ANTI JOIN job_ids USING (job_global_id)
  JOIN cleaned ON global_id = job_global_id
)
SELECT t.global_id AS typed_id, job_pos AS first_row_no, count(j.global_id) AS n_matches,
       CASE WHEN n_matches = 1 THEN min(j.global_id) END AS suggested_id
FROM typed t LEFT JOIN (FROM cleaned WHERE global_id IN (FROM job_ids)) j
  ON t.clean <> '' AND (j.clean = t.clean OR length(t.clean) >= 8 AND starts_with(j.clean, t.clean))
GROUP BY t.global_id, job_pos
