"""Group likely spelling variants in a corpus under their more frequent spellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions.text import ascii_lower
from canvass.llm.pivotal_grams import MIN_WORD_LENGTH, find_one_edit_pairs
from canvass.operators.skew import skew_join, repartition_to_cores
from canvass.sources.files import delete_materialized, materialize

_LETTER_RUN_PATTERN = r"[A-Za-zÀ-ÿ]+"


def extract_words(docs: DataFrame) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each run of Latin-1 letters, with A to Z lowercased.

    Texts are not truncated, and null text yields no rows. Other columns are ignored.
    """
    words = F.regexp_extract_all(ascii_lower("text"), F.lit(_LETTER_RUN_PATTERN), 0)
    return repartition_to_cores(docs.select("doc_id", "text")).select(
        "doc_id", F.explode(words).alias("word")
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each `word` to its final `root` by pointer jumping, doubling the stride each pass."""
    roots = materialize(edges.withColumn("moved", F.lit(True)))
    while not roots.filter("moved").isEmpty():
        next_hops = roots.selectExpr("word AS root", "root AS further")
        updated_roots = skew_join(roots, next_hops, "root", "left").selectExpr(
            "word", "nvl(further, root) AS root", "further IS NOT NULL AS moved"
        )
        previous_roots = roots
        roots = materialize(updated_roots)
        delete_materialized(previous_roots)
    return roots.drop("moved")


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    skew_threshold: int = 32,
) -> DataFrame:
    """Return one row per distinct `word`, with the spelling it is a variant of.

    `n` is the word's frequency and `n_near` is its number of neighbours: words that differ by one
    inserted, deleted or replaced code point. `form` is the most frequent neighbour (ties broken by
    code-point order) and `form_n` is its frequency. Both are null unless that neighbour is at least
    `dominance` times as frequent as the word. `root` is the end of the chain of forms, or the word
    itself if it has no form.

    Null words are ignored, duplicate rows count as separate occurrences, and empty input gives
    empty output.

    Args:
        occurrences: DataFrame with a `word` column, e.g. from `extract_words`; other columns are
            ignored.
        min_length: Words with fewer code points are ignored.
        min_count: Words with fewer occurrences are ignored.
        dominance: Minimum frequency ratio of a form to its variant. Must exceed 1 to avoid cycles.
        skew_threshold: See `find_one_edit_pairs`.
    """
    if min_length < MIN_WORD_LENGTH or dominance <= 1:
        raise ValueError(
            f"min_length must be at least {MIN_WORD_LENGTH} and dominance above 1"
        )
    eligible_words = occurrences.select("word").filter(F.length("word") >= min_length)
    word_counts = eligible_words.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(word_counts.filter(F.col("n") >= min_count))

    symmetric_pairs_sql = "stack(2, word, other, other, word) AS (word, other)"
    neighbours = find_one_edit_pairs(vocabulary, skew_threshold).selectExpr(
        symmetric_pairs_sql
    )
    top_neighbours = (
        neighbours.join(vocabulary.toDF("other", "other_n"), "other")
        .groupBy("word")
        .agg(
            F.expr("count(*) AS n_near"),
            F.expr("min(struct(-other_n, other, other_n)) AS best"),
        )
    )
    form = F.when(F.col("best.other_n") >= F.col("n") * dominance, F.col("best"))
    word_forms = materialize(
        vocabulary.join(top_neighbours, "word", "left").select(
            "word",
            form["other"].alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            form["other_n"].alias("form_n"),
        )
    )
    delete_materialized(vocabulary)
    roots = _resolve_roots(
        word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    )
    return word_forms.join(roots, "word", "left").selectExpr(
        "word", "form", "nvl(root, word) AS root", "n", "n_near", "form_n"
    )
