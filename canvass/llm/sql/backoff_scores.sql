WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS one, generate_subscripts(words, 1) AS place FROM split
), grams AS (
    SELECT *, lag(one) OVER in_order || ' ' || one AS two,
           lag(one, 2) OVER in_order || ' ' || lag(one) OVER in_order || ' ' || one AS three
    FROM words WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    SELECT doc_id, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
           count(one) OVER (PARTITION BY one) - count(one) OVER (PARTITION BY one, doc_id) AS c1,
           count(two) OVER (PARTITION BY two) - count(two) OVER (PARTITION BY two, doc_id) AS c2,
           count(three) OVER (PARTITION BY three)
               - count(three) OVER (PARTITION BY three, doc_id) AS c3
    FROM grams
), scored AS (
    SELECT doc_id, place, sign(c1) + sign(c2) + sign(c3) AS matched,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER in_order
                WHEN c2 > 0 THEN c2 / lag(c1) OVER in_order
                WHEN c1 > 0 THEN c1 / c0
                ELSE 1 / (c0 + 1) END AS word_score
    FROM counted WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, avg(ln(word_score) + (least(place, 3) - matched) * ln(0.4)) AS score,
       count(place) AS n_words, coalesce(score * n_words, 0) AS log_score, exp(-score) AS perplexity,
       [count(*) FILTER (matched = 0), count(*) FILTER (matched = 1),
        count(*) FILTER (matched = 2), count(*) FILTER (matched = 3)] AS matches
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
