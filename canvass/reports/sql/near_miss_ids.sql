WITH real AS (
  SELECT 'jobs' AS entity, job_global_id AS id FROM job_ids UNION SELECT 'users', * FROM user_ids
), typed AS (
  SELECT 'jobs' AS entity, job_global_id AS id FROM worklist UNION SELECT 'users', * FROM staff_ids
  EXCEPT FROM real
), compared AS (
  SELECT entity, typed.id AS typed_id, real.id AS match_id,
         list_distinct(split(typed.id || real.id, '')) AS letters
  FROM typed JOIN real USING (entity) WHERE abs(length(typed.id) - length(real.id)) <= 2
), measured AS (
  -- levenshtein counts bytes, so each code point of a pair is first replaced by a single one.
  SELECT *, array_to_string(letters, '') AS wide,
         array_to_string([chr(n::INT + 1) FOR n IN range(len(letters))], '') AS narrow,
         levenshtein(translate(typed_id, wide, narrow), translate(match_id, wide, narrow))::INT
           AS distance
  FROM compared
)
SELECT entity, typed_id, match_id, distance,
       count(*) OVER (PARTITION BY entity, typed_id ORDER BY distance) = 1 AS suggested
FROM measured WHERE distance <= 2
