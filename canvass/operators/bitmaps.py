"""Exact compressed integer sets, laid out like Roaring bitmaps (Chambi et al., 2016).

A set has one row per non-empty `page` of 32,768 integers, so a row is at most 4 KB regardless of
the set's size. A sparse page stores its sorted two-byte bit positions in `places`. A dense page
stores a `bitmap` in the format of Spark's bitmap aggregates. Members are numbered from 1.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_PAGE = 32_768

# The maximum length of `places`. Beyond this, the search cost outweighs the space saved.
_MAX_LIST_LENGTH = 256


def _is_bit_set_sql(position_sql: str) -> str:
    byte_sql = (
        f"int(conv(hex(substr(bitmap, int({position_sql} DIV 8) + 1, 1)), 16, 10))"
    )
    return f"getbit({byte_sql}, int({position_sql} % 8)) = 1"


def _lists_to_bitmaps(lists: DataFrame, keys: Sequence[str]) -> DataFrame:
    members = lists.select(*keys, F.explode("places").alias("place"))
    return members.groupBy(*keys).agg(F.bitmap_construct_agg("place").alias("bitmap"))


def _members_to_lists(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    return members.groupBy(*keys).agg(
        F.expr("sort_array(collect_set(smallint(place))) AS places")
    )


def _choose_page_encoding(lists: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_sparse = F.size("places") <= _MAX_LIST_LENGTH
    bitmaps = _lists_to_bitmaps(lists.filter(~is_sparse), keys)
    return lists.filter(is_sparse).unionByName(bitmaps, allowMissingColumns=True)


def to_pages(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Encode the distinct `number` values of each `group_cols` group as pages."""
    positions = members.selectExpr(
        *group_cols,
        "bitmap_bucket_number(number) AS page",
        "bitmap_bit_position(number) AS place",
    )
    return _choose_page_encoding(
        _members_to_lists(positions, [*group_cols, "page"]), [*group_cols, "page"]
    )


def union_pages(pages: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge rows that hold the same page of the same set, without decoding any bitmaps."""
    keys = [*group_cols, "page"]
    lists = _members_to_lists(
        pages.select(*keys, F.explode("places").alias("place")), keys
    )
    bitmaps = pages.filter("bitmap IS NOT NULL").select(*keys, "bitmap")
    converted_lists = _lists_to_bitmaps(lists.join(bitmaps, keys, "left_semi"), keys)
    merged = (
        bitmaps.union(converted_lists)
        .groupBy(*keys)
        .agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    )
    unmatched_pages = _choose_page_encoding(
        lists.join(bitmaps, keys, "left_anti"), keys
    )
    return unmatched_pages.unionByName(merged, allowMissingColumns=True)


def to_members(pages: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Decode pages into one row per member. This is the inverse of `to_pages`."""
    set_bits_sql = (
        f"filter(sequence(0, {BITS_PER_PAGE - 1}), place -> {_is_bit_set_sql('place')})"
    )
    positions = pages.selectExpr(
        *group_cols, "page", f"explode(coalesce(places, {set_bits_sql})) AS place"
    )
    return positions.selectExpr(
        *group_cols, f"(page - 1) * {BITS_PER_PAGE} + place + 1 AS number"
    )


def compute_set_sizes(pages: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `n_members` and `n_bytes` for each set, assuming it has no duplicate pages."""
    return pages.groupBy(*group_cols).agg(
        F.expr("sum(nvl(array_size(places), bitmap_count(bitmap))) AS n_members"),
        F.expr("sum(nvl(2 * array_size(places), length(bitmap))) AS n_bytes"),
    )


def anti_join_pages(
    df: DataFrame, pages: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose `number` is not in their group's set, without decoding any pages.

    The join key includes the page, so a set's rows can spread over as many tasks as they span pages.
    """
    keyed_pages = pages.select(
        F.struct(*group_cols, "page").alias("_page"), "places", "bitmap"
    )
    position_sql = "bitmap_bit_position(number)"
    in_list_sql = f"array_contains(places, smallint({position_sql}))"
    same_page = F.col("_page") == F.struct(
        *group_cols, F.bitmap_bucket_number("number").alias("page")
    )
    return df.join(
        keyed_pages,
        same_page & F.expr(f"nvl({in_list_sql}, {_is_bit_set_sql(position_sql)})"),
        "left_anti",
    )
