SELECT entity, global_id, count(*) AS n_rows, min(id) AS first_id,
       count(*) OVER (PARTITION BY entity, translate(global_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                     'abcdefghijklmnopqrstuvwxyz')) > 1 AS case_twin,
       global_id = '' OR regexp_matches(global_id, '[ \n,''"\\\[\]]') AS unsafe
FROM (SELECT 'jobs' AS entity, id, global_id FROM jobs
      UNION ALL SELECT 'users', id, global_id FROM users)
WHERE global_id IS NOT NULL GROUP BY entity, global_id
QUALIFY n_rows > 1 OR case_twin OR unsafe
