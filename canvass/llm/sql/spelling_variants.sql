WITH runs AS (
  SELECT doc_id, unnest(regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[a-zÀ-ÿ]+')) AS word
  FROM documents
), words AS (
  SELECT word, count(*) AS n FROM runs WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), blanks AS (
  SELECT word, n, unnest(flatten([[word[:i] || '_' || word[i + 1:], word[:i] || '_' || word[i + 2:]]
                                  FOR i IN range(length(word) + 1)])) AS pattern
  FROM words
), near AS (
  SELECT word, count(*) AS n_near, first(other ORDER BY other_n DESC, other) AS best,
         max(other_n) AS best_n
  FROM (SELECT DISTINCT a.word, b.word AS other, b.n AS other_n
        FROM blanks a JOIN blanks b USING (pattern) WHERE a.word <> b.word)
  GROUP BY word
), formed AS (
  SELECT word, n, coalesce(n_near, 0) AS n_near, IF(best_n >= 2 * n, best, NULL) AS form,
         IF(best_n >= 2 * n, best_n, NULL) AS form_n
  FROM words LEFT JOIN near USING (word)
), roots AS (
  WITH RECURSIVE chain AS (
    SELECT word, word AS root, form AS onward FROM formed
    UNION ALL
    SELECT chain.word, formed.word, formed.form FROM chain JOIN formed ON formed.word = onward
  )
  SELECT word, root FROM chain WHERE onward IS NULL
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN roots USING (word)
