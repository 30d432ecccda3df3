"""JSON parsing and serialization helpers that avoid manual quoting and string splitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_json_strict(json_col: str) -> Column:
    """Parse a string column as a variant, returning null unless it holds exactly one JSON value.

    Spark's parser stops after the first value and would accept `{}<html>`. To detect trailing
    content, the text is wrapped in an array with its own hash as a sentinel second element, which
    the parser must reach.
    """
    return F.expr(f"""transform(
            array(try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))),
            framed -> IF(try_variant_get(framed, '$[1]', 'bigint') = xxhash64({json_col}),
                         try_variant_get(framed, '$[0]'), NULL))[0]""")


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column in a way that stops downstream filters from recomputing it.

    Catalyst inlines a projected expression into each filter that it pushes down, but it does not
    push a filter through a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def with_parsed_json(df: DataFrame, json_col: str) -> DataFrame:
    """Add `document`, the parsed JSON column, and `refused`, the raw text where parsing failed.

    Pass `refused` to `bulky_json.apply_fallback_parser` before treating it as malformed.
    """
    parsed_df = with_column_computed_once(df, "document", parse_json_strict(json_col))
    return parsed_df.selectExpr(
        "*", f"IF(document IS NULL, {json_col}, NULL) AS refused"
    )


def decode_ids(json_col: str) -> Column:
    """Parse a JSON array of ids. Null or empty input gives an empty array; invalid input raises."""
    return F.when(
        F.expr(f"coalesce({json_col}, '') = ''"), F.array().cast("array<string>")
    ).otherwise(
        F.coalesce(
            parse_json_strict(json_col).try_cast("array<string>"),
            F.raise_error(
                F.concat(F.lit("id list is not a JSON array: "), F.col(json_col))
            ),
        )
    )


def encode_payload(*fields: Column | str) -> Column:
    """Serialize the given fields as a JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
