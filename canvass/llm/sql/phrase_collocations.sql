WITH pieces AS (
  SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
  FROM (SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(
                 translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                 '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)
), totals AS (
  SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), counts AS (
  SELECT lang, words, count(*) AS f
  FROM (SELECT lang, unnest(flatten(
                 [[words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]
                  FOR size IN [1, 2, 3, 4]])) AS words
        FROM pieces)
  GROUP BY ALL HAVING f >= 30
), inner_phrases AS (
  SELECT lang, f, unnest(flatten(
           [[words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]
            FOR size IN range(2, len(words))])) AS words
  FROM counts
), cuts AS (
  SELECT lang, words, f AS a, unnest(range(1, len(words))) AS cut
  FROM counts c
  WHERE NOT EXISTS (FROM inner_phrases i
                    WHERE i.lang = c.lang AND i.words = c.words AND 100 * i.f >= 80 * c.f)
), weakest AS (
  SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, tail.f AS r, cut,
         (2000000::HUGEINT * a // (l + r))::BIGINT AS score
  FROM cuts c
  JOIN counts head ON head.lang = c.lang AND head.words = c.words[:cut]
  JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[cut + 1:]
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score, cut
FROM weakest JOIN totals USING (lang)
QUALIFY rank <= 2000
