"""Where two large tables differ, found by a tree of multiset digests over hash ranges.

A range's digest is the number of its rows and the sums of their hashes, so it is the same in any
order and tells repeats apart. Tasks add their digests up before the shuffle. Only the ranges whose
digests differ are split further, and only the rows of the last such ranges are ever shuffled.

Each level reads both tables once more. That pays as long as a small share of the rows differs, or
the differences keep to a few values of the columns at the root of the tree, such as recent dates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.operators.skew import probably_among
from canvass.sources.files import release, written

# Hashes are summed in pieces this narrow, so that four trillion rows cannot overflow a sum.
_PIECE_BITS = 21


def _signed(one: DataFrame, other: DataFrame) -> DataFrame:
    """Both tables' rows with a `_sign`, a `_place` among the ranges and a second hash `_mark`."""
    # A hash skips nulls, so it is also told where they are.
    values = ", ".join(f"{name} IS NULL, {name}" for name in one.columns)
    both = one.selectExpr("*", "1 AS _sign").unionByName(
        other.selectExpr("*", "-1 AS _sign")
    )
    return both.selectExpr(
        "*", f"xxhash64({values}) AS _place", f"xxhash64(1, {values}) AS _mark"
    )


def _unequal_ranges(ranged: DataFrame, surplus_only: bool) -> DataFrame:
    """Each `_range` in which the signed digests do not cancel out, with its `size` in rows."""
    hashes = ["_place", *(f"_mark >> {piece * _PIECE_BITS}" for piece in range(3))]
    sums = [
        f"sum(_sign * (({value}) & {(1 << _PIECE_BITS) - 1})) != 0" for value in hashes
    ]
    unequal = F.expr(" OR ".join(["sum(_sign) != 0", *sums]))
    if surplus_only:
        # The first table has no surplus in a range in which it has no rows.
        unequal &= F.max("_sign") > 0
    digests = ranged.groupBy("_range").agg(
        F.count("*").alias("size"), unequal.alias("unequal")
    )
    return digests.filter("unequal")


def suspect_rows(
    one: DataFrame,
    other: DataFrame,
    roots: Sequence[str],
    leaf_size: int,
    level_bits: int,
    surplus_only: bool = False,
) -> DataFrame:
    """The rows of the leaf ranges that differ, with `_sign` 1 from `one` and -1 from `other`."""
    rows = _signed(one, other)

    def in_ranges(of: DataFrame, bits: int) -> DataFrame:
        leading = F.shiftrightunsigned("_place", 64 - bits) if bits else F.lit(0)
        return of.withColumn("_range", F.xxhash64(*roots, leading))

    bits, unequal = 0, written(_unequal_ranges(in_ranges(rows, 0), surplus_only))
    depth = ((unequal.agg(F.max("size")).first()[0] or 0) // leaf_size).bit_length()
    while True:
        suspects = probably_among(in_ranges(rows, bits), unequal, "_range")
        if bits == depth:
            return suspects.select(*one.columns, "_sign")
        bits, parents = min(bits + level_bits, depth), unequal
        unequal = written(_unequal_ranges(in_ranges(suspects, bits), surplus_only))
        release(parents)


def differences(
    one: DataFrame,
    other: DataFrame,
    roots: Sequence[str] = (),
    leaf_size: int = 32,
    level_bits: int = 10,
    surplus_only: bool = False,
) -> DataFrame:
    """Each distinct row that the tables do not hold equally often, with `n_one` and `n_other`.

    Nulls equal each other. The counts are exact; a range is wrongly taken for equal only if 84 bits
    of hash sums collide.

    Args:
        one, other: Tables with the same columns. Both must read alike every time.
        roots: Columns whose values are the first level of the tree.
        leaf_size: About the most rows, of both tables together, in a range of the last level.
        level_bits: A range is split into at most 2 ** level_bits.
        surplus_only: Return just the rows that `one` holds more often. Ranges that only `other`
            fills are then neither split nor shuffled.
    """
    suspects = suspect_rows(one, other, roots, leaf_size, level_bits, surplus_only)
    counts = suspects.groupBy(*one.columns).agg(
        F.expr("count_if(_sign > 0) AS n_one"), F.expr("count_if(_sign < 0) AS n_other")
    )
    return counts.filter("n_one > n_other" if surplus_only else "n_one != n_other")
