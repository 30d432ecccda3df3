"""Mitigate data skew when a single key or file holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.sources.files import count_files

# Maximum number of 64-bit words in a Bloom filter, which also bounds the rows broadcast for it.
_BLOOM_FILTER_WORDS = 1 << 20

# Number of salt values per key in a salted join.
_NUM_SALTS = 64

# Maximum number of copies of one row generated by a single task.
_COPIES_PER_TASK = 100_000

# Maximum size of the ids to broadcast, including an allowance for per-row hash table overhead.
_MAX_BROADCAST_BYTES = 64 << 20


def skew_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup` with few rows per key.

    Adaptive query execution broadcasts a side that it measures to be small, and otherwise splits a
    skewed partition across many tasks. However, it only splits if both sides come directly from a
    shuffle and no downstream step relies on the join's partitioning, which rules out the common
    case of a lookup that was just aggregated by the same key. Adding a derived join key forces the
    join to use its own shuffles, so both conditions always hold. The derived key is nearly
    constant, so it takes no space in a compressed shuffle.

    Deduplicate `df` first: identical rows compress so well that their partition looks small.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    derived_key_sql = f"hash({', '.join(join_keys)}) = 0 AS _route"
    joined = df.selectExpr("*", derived_key_sql).join(
        lookup.selectExpr("*", derived_key_sql), [*join_keys, "_route"], how
    )
    return joined.drop("_route")


def salted_anti_join(df: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is not in `excluded`, preserving all columns and duplicates.

    Rows are salted by input partition id, which spreads out even large numbers of identical rows.
    """
    salted = df.select(
        F.col(key).cast(excluded.schema[key].dataType).alias(key),
        F.expr(f"spark_partition_id() % {_NUM_SALTS} AS salt"),
        F.struct("*").alias("row"),
    )
    replicated_keys = excluded.selectExpr(
        key, f"explode(sequence(0, {_NUM_SALTS - 1})) AS salt"
    )
    return salted.join(replicated_keys, [key, "salt"], "left_anti").select("row.*")


def _bloom_filter_join(
    df: DataFrame, wanted: DataFrame, key: str, how: str
) -> DataFrame:
    word_index = f"xxhash64({key}) >> 32 & {_BLOOM_FILTER_WORDS - 1}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(xxhash64({key}) >> {shift} & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = wanted.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    might_contain = F.expr(f"_word = ({word_index}) AND (({bitmask}) & ~_bits) = 0")
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def bloom_semi_join(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is in `wanted`, plus false positives, without shuffling `df`.

    `wanted` is broadcast as a sparse Bloom filter that omits empty words, so it is tiny for a few
    keys and bounded for any number. At ten million keys the false positive rate is one in fifteen.
    """
    return _bloom_filter_join(df, wanted, key, "left_semi")


def bloom_anti_join(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows that `bloom_semi_join` filters out."""
    return _bloom_filter_join(df, wanted, key, "left_anti")


def sparse_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join, shuffling only the rows that pass a Bloom filter. Materialize both sides first."""
    matched = skew_join(bloom_semi_join(df, lookup, key), lookup, key, "left")
    return matched.unionByName(
        bloom_anti_join(df, lookup, key), allowMissingColumns=True
    )


def broadcast_if_small(ids: DataFrame, *columns: str) -> DataFrame:
    """Select `columns`, with a broadcast hint if their measured size fits. Materialize `ids` first."""
    ids = ids.select(*columns)
    row_bytes_sql = " + ".join(f"octet_length(string({name}))" for name in columns)
    total_bytes = ids.selectExpr(f"nvl(sum({row_bytes_sql} + 32), 0)").first()[0]
    return F.broadcast(ids) if total_bytes <= _MAX_BROADCAST_BYTES else ids


def replicate_rows(
    df: DataFrame, count_expr: str, index_col: str | None = None
) -> DataFrame:
    """Repeat each row `count_expr` (a SQL expression) times, splitting large counts across tasks.

    If given, `index_col` names a column that numbers each row's copies from 1.
    """
    chunk_starts_sql = f"explode(sequence(1L, _times, {_COPIES_PER_TASK}L)) AS _first"
    copy_indices_sql = (
        f"explode(sequence(_first, least(_first + {_COPIES_PER_TASK - 1}, _times)))"
    )
    with_counts = df.selectExpr("*", f"bigint({count_expr}) AS _times").filter(
        "_times > 0"
    )
    # The chunks look tiny, so without an explicit count Spark would coalesce them to one partition.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = with_counts.selectExpr("*", chunk_starts_sql).repartition(
        num_partitions, *df.columns, "_first"
    )
    replicated = chunks.selectExpr(*df.columns, f"{copy_indices_sql} AS _number")
    return (
        replicated.withColumnRenamed("_number", index_col)
        if index_col
        else replicated.drop("_number")
    )


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition input read from fewer files than there are cores, ahead of expensive parsing."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_files = not df.isStreaming and 0 < count_files(df) < num_cores
    return df.repartition(num_cores) if has_few_files else df
