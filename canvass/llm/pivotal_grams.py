"""Find all word pairs at edit distance 1 with a pivotal prefix filter (Deng, Li and Feng, 2014).

Bigrams are ordered by ascending frequency, and a word's prefix is its first three in that order.
Its pivots are two non-overlapping bigrams of the prefix, so one edit affects at most one of them.
In any matching pair, the word whose prefix ends earlier thus has a pivot in the other's prefix.

The position filter is exact for a single edit. If the edit follows the left pivot, the words match
up to that pivot. Otherwise it precedes the right pivot, and they match from that pivot onward.
Posting lists are therefore keyed by the bigram, its offset from the corresponding end of the word,
the text in between and a word length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.operators.skew import skew_join
from canvass.sources.files import delete_materialized, materialize

# Shorter words cannot contain two non-overlapping bigrams.
MIN_WORD_LENGTH = 4

# One edit affects up to two bigrams, so a prefix needs three.
_PREFIX_SIZE = 3

# A skewed posting list splits its words into one more segment each time it grows by this factor.
_GROWTH_PER_SEGMENT = 8

# Cheap prefilter with no false negatives. Truncating the words can add a second edit.
_EDIT_DISTANCE_PREFILTER_SQL = """levenshtein(left(word, 32), left(other, 32),
    IF(greatest(length(word), length(other)) > 32, 2, 1)) >= 0"""

_POSITION_FIELDS = ("first", "last")


def with_prefixes(words: DataFrame) -> DataFrame:
    """Add a `prefix` column holding each word's rarest bigrams, in ascending order of frequency.

    The input needs a unique `id` and a `word`. Each bigram has a `cost` (the number of words that
    contain it) and the offsets of its `first` and `last` occurrence.
    """
    bigrams = F.regexp_extract_all("word", F.lit("(?s)(?=(..))."))
    grams = words.select("id", F.explode(F.array_distinct(bigrams)).alias("gram"))
    costs = materialize(grams.groupBy("gram").agg(F.count("*").alias("cost")))
    sorted_grams = F.sort_array(F.collect_list(F.struct("cost", "gram")))
    rarest_grams = F.slice(sorted_grams, 1, _PREFIX_SIZE).alias("prefix")
    add_offsets_sql = """transform(prefix, it -> struct(
        it.cost AS cost, it.gram AS gram, instr(word, it.gram) - 1 AS first,
        length(word) - instr(reverse(word), reverse(it.gram)) - 1 AS last))"""
    prefixes = skew_join(grams, costs, "gram").groupBy("id").agg(rarest_grams)
    return words.join(prefixes, "id").withColumn("prefix", F.expr(add_offsets_sql))


def choose_pivots(prefix: Column) -> Column:
    """Return the lowest-cost pair of non-overlapping bigrams in a prefix, as `left` and `right`.

    Uses dynamic programming over the occurrences from left to right, tracking the cheapest single
    bigram before the `latest` one and the cheapest pair so far. Only first and last occurrences are
    considered, since the left pivot can always move to its first and the right pivot to its last.
    """

    def build_occurrence(gram: Column, field: str) -> Column:
        return F.struct(gram[field].alias("at"), gram.alias("gram"))

    def update_state(state: Column, current: Column) -> Column:
        latest, gram = state["latest"], current["gram"]
        best_single = F.least(state["single"], latest["gram"])
        left = F.when(latest["at"] + 2 <= current["at"], best_single).otherwise(
            state["single"]
        )
        cost = (left["cost"] + gram["cost"]).alias("cost")
        pair = F.when(
            left.isNotNull(), F.struct(cost, left.alias("left"), gram.alias("right"))
        )
        best_pair = F.least(state["pair"], pair)
        return F.struct(
            best_single.alias("single"),
            current.alias("latest"),
            best_pair.alias("pair"),
        )

    occurrences = F.transform(
        prefix,
        lambda gram: F.array(
            *(build_occurrence(gram, field) for field in _POSITION_FIELDS)
        ),
    )
    gram_type = "struct<cost: long, gram: string, first: int, last: int>"
    initial_state = F.expr("(NULL, NULL, NULL)").cast(
        f"struct<single: {gram_type}, latest: struct<at: int, gram: {gram_type}>, "
        f"pair: struct<cost: long, left: {gram_type}, right: {gram_type}>>"
    )
    sorted_occurrences = F.sort_array(F.array_distinct(F.flatten(occurrences)))
    return F.aggregate(
        sorted_occurrences, initial_state, update_state, lambda state: state["pair"]
    )


def _hash_from_start(gram: Column) -> Column:
    return F.xxhash64(gram["gram"], gram["first"], F.left("word", gram["first"]))


def _hash_from_end(gram: Column) -> Column:
    return F.xxhash64(
        gram["gram"],
        gram["last"] - F.length("word"),
        F.substr("word", gram["last"] + 3),
    )


def _build_signatures(prefixes: DataFrame) -> DataFrame:
    """Return each word with its highest prefix cost (`reach`) and hashed `pivots` and `probes`."""
    return prefixes.withColumn("pair", choose_pivots(F.col("prefix"))).select(
        "word",
        F.element_at("prefix", -1)["cost"].alias("reach"),
        F.array(
            _hash_from_start(F.col("pair.left")), _hash_from_end(F.col("pair.right"))
        ).alias("pivots"),
        F.concat(
            F.transform("prefix", _hash_from_start),
            F.transform("prefix", _hash_from_end),
        ).alias("probes"),
    )


def _build_postings(
    signatures: DataFrame, keys_col: str, length_tolerance: int
) -> DataFrame:
    """Emit a posting per word, key and `size` within `length_tolerance` of the word's length.

    The `list` column identifies the posting list.
    """
    sizes_sql = f"explode(sequence(length(word) - {length_tolerance}L, length(word) + {length_tolerance})) AS size"
    exploded = signatures.selectExpr(
        "word", "reach", f"explode({keys_col}) AS key"
    ).selectExpr("*", sizes_sql)
    return exploded.selectExpr("word", "reach", "size", "xxhash64(key, size) AS list")


def _find_skewed_lists(
    pivots: DataFrame, probes: DataFrame, skew_threshold: int
) -> DataFrame:
    """Find posting lists whose pivot and probe counts both exceed `skew_threshold`.

    The `segments` column gives the number of segments to split each list's words into.
    """
    postings = pivots.selectExpr("list", "true AS pivotal").union(
        probes.selectExpr("list", "false")
    )
    smaller_count = F.expr("least(count_if(pivotal), count_if(NOT pivotal)) AS n")
    skewed_lists = (
        postings.groupBy("list").agg(smaller_count).filter(f"n > {skew_threshold:d}")
    )
    return skewed_lists.selectExpr(
        "list", f"ceil(log({_GROWTH_PER_SEGMENT}, n)) + 1 AS segments"
    )


def _split_skewed_lists(postings: DataFrame, skewed_lists: DataFrame) -> DataFrame:
    """Split skewed lists by the segment containing the edit; matching words agree outside it."""
    before_sql = "left(word, int((segment - 1) * size DIV segments))"
    after_sql = "right(word, int(size - segment * size DIV segments))"
    return (
        skew_join(postings, skewed_lists, "list", "left")
        .selectExpr("*", "explode_outer(sequence(1, segments)) AS segment")
        .selectExpr(
            "word",
            "reach",
            f"xxhash64(list, segment, {before_sql}, {after_sql}) AS cell",
        )
    )


def is_one_edit_apart(word: Column, other: Column) -> Column:
    """Check in linear time whether words differ by one inserted, deleted or replaced code point."""
    word_len = F.length(word)
    other_len = F.length(other)
    half_len = F.shiftright(F.least(word_len, other_len), 1)
    half_matches = (F.left(word, half_len) == F.left(other, half_len)) | (
        F.right(word, half_len) == F.right(other, half_len)
    )
    char_matches = F.zip_with(
        F.split(word, ""), F.split(other, ""), lambda a, b: a.eqNullSafe(b)
    )
    edit_pos = F.array_position(char_matches, False).cast("int")
    suffix = F.substr(word, edit_pos + (word_len >= other_len).cast("int"))
    other_suffix = F.substr(other, edit_pos + (other_len >= word_len).cast("int"))
    return (
        (word != other)
        & (F.abs(word_len - other_len) <= 1)
        & half_matches
        & (suffix == other_suffix)
    )


def find_one_edit_pairs(words: DataFrame, skew_threshold: int = 32) -> DataFrame:
    """Return all word pairs at edit distance 1, as `word` and `other` with `word < other`.

    Nulls and words shorter than `MIN_WORD_LENGTH` code points are ignored. Duplicates count once.

    Args:
        words: DataFrame with a `word` column; other columns are ignored.
        skew_threshold: Posting lists whose pivot and probe counts both exceed this are split
            before the join to limit the number of comparisons. Does not affect the result.
    """
    distinct_words = (
        words.select("word").filter(F.length("word") >= MIN_WORD_LENGTH).distinct()
    )
    indexed_words = materialize(
        distinct_words.withColumn("id", F.monotonically_increasing_id())
    )
    signatures = materialize(_build_signatures(with_prefixes(indexed_words)))
    pivots = _build_postings(signatures, "pivots", 1)
    probes = _build_postings(signatures, "probes", 0)
    skewed_lists = materialize(_find_skewed_lists(pivots, probes, skew_threshold))
    candidates = materialize(
        _split_skewed_lists(pivots, skewed_lists)
        .join(
            _split_skewed_lists(probes, skewed_lists).toDF(
                "other", "other_reach", "cell"
            ),
            "cell",
        )
        .filter(
            f"word != other AND reach <= other_reach AND {_EDIT_DISTANCE_PREFILTER_SQL}"
        )
        .select(
            F.least("word", "other").alias("word"),
            F.greatest("word", "other").alias("other"),
        )
        .distinct()
    )
    pairs = materialize(
        candidates.filter(is_one_edit_apart(F.col("word"), F.col("other")))
    )
    delete_materialized(indexed_words, signatures, skewed_lists, candidates)
    return pairs
