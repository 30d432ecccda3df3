"""Parse sheet exports into numbered worklist rows.

An export's `body` is a JSON object whose `values` is a ragged grid with the header row first.
Sheets are edited by hand, so columns are resolved by name, and each export is accepted or rejected
as a whole.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions.bulky_json import to_text, parse_json, apply_fallback_parser
from canvass.functions.jsontext import with_column_computed_once, with_parsed_json
from canvass.operators.ordered import top_k
from canvass.operators.skew import repartition_to_cores
from canvass.operators.worklist import get_latest_per_job
from canvass.sources.tables import Tables

# Column headers required in a worklist sheet. Names must match exactly.
REQUIRED_COLUMNS = ("global_id", "sent_by", "name", "additional_cc")


def _parse_grid_fallback(body: str) -> list[list[str | None]] | None:
    try:
        document = parse_json(body)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    grid = [] if document.get("values") is None else document["values"]
    if not isinstance(grid, list) or not all(isinstance(row, list) for row in grid):
        return None
    return [[to_text(cell) for cell in row] for row in grid]


def parse_grids(exports: DataFrame) -> DataFrame:
    """Replace `body` with `grid`: empty if the export has no values, null if it is malformed."""
    parsed = with_parsed_json(repartition_to_cores(exports), "body").selectExpr(
        "* EXCEPT (body, document)",
        "try_cast(document AS struct<values: variant>) AS envelope",
    )
    grids = parsed.selectExpr(
        "* EXCEPT (envelope)",
        """CASE WHEN envelope IS NULL THEN NULL
                WHEN envelope.values IS NULL OR is_variant_null(envelope.values) THEN array()
                ELSE try_cast(envelope.values AS array<array<string>>) END AS grid""",
    )
    fallback_grid = apply_fallback_parser(
        F.col("refused"), _parse_grid_fallback, pa.list_(pa.list_(pa.string()))
    )
    return grids.withColumn("grid", F.coalesce("grid", fallback_grid)).selectExpr(
        "* EXCEPT (refused, grid)",
        "IF(exists(grid, row -> row IS NULL), NULL, grid) AS grid",
    )


def resolve_headers(grids: DataFrame) -> DataFrame:
    """Replace `grid` with its data `rows` and the `offsets` of the required columns.

    Duplicate headers resolve to the first occurrence. A missing column has offset -1.
    """
    offsets_sql = ", ".join(
        f"int(array_position(get(grid, 0), '{name}')) - 1 AS {name}"
        for name in REQUIRED_COLUMNS
    )
    return with_column_computed_once(
        grids, "offsets", F.expr(f"struct({offsets_sql})")
    ).selectExpr("* EXCEPT (grid)", "slice(grid, 2, array_size(grid)) AS rows")


def validate_exports(exports: DataFrame) -> DataFrame:
    """Validate each export, adding `status`, `missing_columns` and `first_short_row`.

    `status` is 'ok' or the first failure among 'bad_json', 'no_values', 'missing_column' and
    'short_row' (a row that ends before its job id cell). Rows are numbered from 1 after the header.
    """
    missing_columns_sql = ", ".join(
        f"IF(offsets.{name} < 0, '{name}', NULL)" for name in REQUIRED_COLUMNS
    )
    checked = resolve_headers(parse_grids(exports)).selectExpr(
        "*",
        f"array_compact(array({missing_columns_sql})) AS missing_columns",
        """nullif(array_position(transform(rows, row -> size(row) <= offsets.global_id), true), 0)
           AS first_short_row""",
    )
    return checked.selectExpr(
        "*",
        """CASE WHEN rows IS NULL THEN 'bad_json'
                WHEN offsets.global_id IS NULL THEN 'no_values'
                WHEN size(missing_columns) > 0 THEN 'missing_column'
                WHEN first_short_row IS NOT NULL THEN 'short_row'
                ELSE 'ok' END AS status""",
    )


def filter_accepted_exports(validated_exports: DataFrame) -> DataFrame:
    """Keep the exports that passed validation."""
    return validated_exports.filter("status = 'ok'").drop(
        "status", "missing_columns", "first_short_row"
    )


def filter_rejected_exports(validated_exports: DataFrame) -> DataFrame:
    """Keep the exports that failed validation, adding a `reason` for the sheet's editor."""
    return validated_exports.filter("status != 'ok'").selectExpr(
        "* EXCEPT (offsets, rows, missing_columns, first_short_row)",
        """CASE status
             WHEN 'bad_json' THEN 'the export is not a JSON object holding a grid'
             WHEN 'no_values' THEN 'the sheet is empty'
             WHEN 'missing_column' THEN 'the header lacks ' || array_join(missing_columns, ', ')
             ELSE 'row ' || first_short_row || ' ends before global_id' END AS reason""",
    )


def read_valid_exports(tables: Tables) -> DataFrame:
    """Read and parse `sheet_exports`, keeping the rows that pass validation."""
    return filter_accepted_exports(validate_exports(tables.read("sheet_exports")))


def get_latest_per_sheet(exports: DataFrame) -> DataFrame:
    """Return each sheet's most recently fetched export, breaking ties by highest `export_id`."""
    newest_first = [F.desc("fetched_at"), F.desc("export_id")]
    return top_k(exports, ["sheet_id"], newest_first, 1).drop("pos")


def explode_sheet_rows(
    valid_exports: DataFrame, key_cols: Sequence[str] = ("export_id",)
) -> DataFrame:
    """Explode accepted exports into rows with `row_no` and the required cells, null if missing."""
    return valid_exports.selectExpr(
        *key_cols, "offsets", "posexplode(rows) AS (index, cells)"
    ).selectExpr(
        *key_cols,
        "index + 1L AS row_no",
        *(f"get(cells, offsets.{name}) AS {name}" for name in REQUIRED_COLUMNS),
    )


def build_sheet_worklists(
    valid_exports: DataFrame, key_cols: Sequence[str] = ("export_id",)
) -> DataFrame:
    """Return one entry per accepted export and job. `key_cols` must uniquely identify an export."""
    return get_latest_per_job(
        explode_sheet_rows(valid_exports, key_cols), key_cols
    ).drop("n_rows")
