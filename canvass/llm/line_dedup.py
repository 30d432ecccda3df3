"""Incremental, reversible deduplication of lines that appear in many documents.

A line's key is the SHA-256 of the line after trimming ASCII whitespace and lowercasing ASCII
letters. `LineIndex` maintains three tables:

- `references`: for each key and document, the line numbers where the key occurs;
- `counts`: for each key, the exact document count and the `keeper` document that retains the line;
- `filters`: sharded cuckoo filters of the keys that are common enough to be dropped.

The filters use two bytes per slot and rule out nearly all lines; the rest are checked against the
exact counts. Inserting or deleting documents recounts only the keys in those documents, and updates
the filters only for keys that cross the threshold. Deleting a document therefore restores lines
that fall below the threshold, and promotes the next document wherever it was the keeper. Only
changed rows are written, as deltas that are merged into the base tables on read.
"""

from collections import defaultdict
from dataclasses import dataclass, replace
from functools import partial, reduce
from hashlib import sha256
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm import cuckoo
from canvass.llm.corpus import (
    DOCUMENT_KEY_COLS,
    get_unused_column_name,
    join_results,
    version,
)
from canvass.llm.words import to_list_array, to_struct_array, make_text_udf
from canvass.operators.skew import bloom_semi_join, skew_join
from canvass.sources.files import delete_materialized, materialize
from canvass.sources.store import StoredBundle

_TABLE_SCHEMAS = {
    "references": "doc_id long, version long, key binary, lines array<int>",
    "counts": "key binary, n_docs long, keeper long",
    "filters": cuckoo.FILTER_SCHEMA,
}
_SETTINGS_SCHEMA = "min_chars long, min_docs long, shards long"

# A delta holds the affected document ids, their references, and the updated counts and filters.
_DELTA_SCHEMAS = {**_TABLE_SCHEMAS, "doc_ids": "doc_id long"}

# Limit on the deltas saved on top of the base tables before they are compacted by a full rewrite.
_MAX_DELTAS = 16


def _compute_line_keys(texts: pa.Array, min_chars: int) -> pa.ListArray:
    split_texts = pc.split_pattern(texts.fill_null(""), "\n")
    lines = pc.ascii_lower(pc.ascii_trim_whitespace(split_texts.flatten()))
    line_indices = np.flatnonzero(pc.utf8_length(lines).to_numpy() >= min_chars)
    doc_indices = pc.list_parent_indices(split_texts).to_numpy()[line_indices]
    line_nos = (line_indices - split_texts.offsets.to_numpy()[doc_indices]).tolist()
    line_nos_by_doc_key = defaultdict(list)
    for doc_idx, line_no, line in zip(
        doc_indices.tolist(), line_nos, lines.take(line_indices).cast(pa.binary())
    ):
        line_nos_by_doc_key[doc_idx, sha256(line.as_py()).digest()].append(line_no)
    keys = to_struct_array(
        key=pa.array([key for _, key in line_nos_by_doc_key], pa.binary()),
        lines=pa.array(list(line_nos_by_doc_key.values()), pa.list_(pa.int32())),
    )
    key_doc_indices = np.array(
        [doc_idx for doc_idx, _ in line_nos_by_doc_key], np.int64
    )
    return to_list_array(keys, np.bincount(key_doc_indices, minlength=len(texts)))


def _build_line_references(docs: DataFrame, min_chars: int) -> DataFrame:
    line_keys_udf = make_text_udf(
        partial(_compute_line_keys, min_chars=min_chars),
        "array<struct<key: binary, lines: array<int>>>",
    )
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    keyed_docs = docs_with_id.select(
        F.col("doc_id").cast("long"), version(), line_keys_udf("text").alias("keys")
    )
    return materialize(keyed_docs.select(*DOCUMENT_KEY_COLS, F.inline("keys")))


def _count_docs_per_key(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(
        F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper")
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return skew_join(bloom_semi_join(df, keys, "key"), keys, "key", "left_semi")


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of which documents contain which lines. Updates return a new index.

    A line of at least `min_chars` code points is common if it appears in at least `min_docs`
    documents. Rows sharing a `doc_id` count as one document. Rows with a null `doc_id` are ignored.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_chars: int
    min_docs: int
    shards: int
    loaded_from: tuple[str, ...] = ()
    unsaved: tuple[dict[str, DataFrame], ...] = ()

    @classmethod
    def build(cls, docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> Self:
        """Build an index from the `doc_id` and `text` columns."""
        references = _build_line_references(docs, min_chars)
        counts = materialize(_count_docs_per_key(references))
        filters = cuckoo.create_empty_filters(docs.sparkSession)
        return cls(
            references, counts, filters, min_chars, min_docs, shards=0
        )._with_room()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the index most recently saved at `path`."""
        bundle = StoredBundle(spark, path)
        folders = bundle.folders()
        tables = bundle.read({**_TABLE_SCHEMAS, "settings": _SETTINGS_SCHEMA})
        index = cls(**tables.pop("settings").first().asDict(), **tables)
        index = reduce(
            cls._with,
            (bundle.read(_DELTA_SCHEMAS, folder) for folder in folders[1:]),
            index,
        )
        return replace(index, loaded_from=tuple(folders), unsaved=())

    def save(self, path: str) -> None:
        """Save the index, appending only its deltas if `path` still holds the loaded version.

        Each delta is committed atomically, so a crash leaves a consistent earlier index in place.
        """
        spark = self.counts.sparkSession
        bundle = StoredBundle(spark, path)
        n_commits = len(self.loaded_from) + len(self.unsaved)
        is_current = self.loaded_from and self.loaded_from == tuple(bundle.folders())
        if is_current and n_commits <= _MAX_DELTAS:
            for delta in self.unsaved:
                bundle.append(**delta)
        else:
            settings = spark.createDataFrame(
                [(self.min_chars, self.min_docs, self.shards)], _SETTINGS_SCHEMA
            )
            bundle.replace(
                settings=settings,
                **{name: getattr(self, name) for name in _TABLE_SCHEMAS},
            )

    def insert(self, docs: DataFrame) -> Self:
        """Upsert documents by `doc_id`. This operation is idempotent."""
        return self._changed(
            docs.select("doc_id"), _build_line_references(docs, self.min_chars)
        )

    def delete(self, docs: DataFrame) -> Self:
        """Delete the documents with the given `doc_id`s. Unknown ids are ignored."""
        return self._changed(docs.select("doc_id"), self.references.limit(0))

    def drop_lines(self, docs: DataFrame) -> DataFrame:
        """Remove each common line from `text`, except in the largest `doc_id` that contains it.

        Adds `n_lines`, the original line count, and `dropped`, the zero-based `line_no` and `line`
        of each removed line, which `restore_lines` uses to rebuild the text. Existing columns with
        these names are overwritten; other columns pass through. A null or empty text counts as one
        empty line and is left unchanged. Texts that are not in the index are also left unchanged.
        Duplicate rows get identical results, and empty input produces empty output.
        """
        candidates = cuckoo.might_contain(self.references, self.filters, self.shards)
        duplicates = skew_join(candidates, self._common(), "key").filter(
            "doc_id != keeper"
        )
        line_nos_agg = F.sort_array(F.flatten(F.collect_set("lines"))).alias("numbers")
        drops_col = get_unused_column_name(docs, "drops")
        split_col = get_unused_column_name(docs, "split")
        joined = join_results(
            docs, duplicates.groupBy(*DOCUMENT_KEY_COLS).agg(line_nos_agg), drops_col
        )

        lines = F.col(split_col)
        dropped_line_nos = F.coalesce(F.col(drops_col)["numbers"], F.array())
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_line_nos
        )
        deduped_text = F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )
        dropped_lines = F.transform(
            dropped_line_nos,
            lambda line_no: F.struct(
                line_no.alias("line_no"), lines[line_no].alias("line")
            ),
        )
        output_cols = {
            "text": F.when(F.size(dropped_line_nos) > 0, deduped_text).otherwise(
                F.col("text")
            ),
            "n_lines": F.size(lines).cast("long"),
            "dropped": dropped_lines,
        }
        joined = joined.withColumn(
            split_col, F.split(F.coalesce("text", F.lit("")), "\n")
        )
        return joined.withColumns(output_cols).drop(drops_col, split_col)

    def _common(self) -> DataFrame:
        return self.counts.filter(F.col("n_docs") >= self.min_docs)

    def _with(self, delta: dict[str, DataFrame]) -> Self:
        unchanged = {
            "references": self.references.join(delta["doc_ids"], "doc_id", "left_anti"),
            "counts": self.counts.join(delta["counts"], "key", "left_anti"),
            "filters": self.filters.join(delta["filters"], "shard", "left_anti"),
        }
        tables = {name: df.unionByName(delta[name]) for name, df in unchanged.items()}
        tables["counts"] = tables["counts"].filter("n_docs > 0")
        return replace(self, **tables, unsaved=(*self.unsaved, delta))

    def _changed(self, docs: DataFrame, added_refs: DataFrame) -> Self:
        doc_ids = materialize(docs.select(F.col("doc_id").cast("long")).distinct())
        candidate_refs = bloom_semi_join(self.references, doc_ids, "doc_id")
        removed_refs = candidate_refs.join(doc_ids, "doc_id", "left_semi")
        affected_keys = materialize(
            removed_refs.union(added_refs).select("key").distinct()
        )
        retained_refs = _filter_by_keys(self.references, affected_keys).join(
            doc_ids, "doc_id", "left_anti"
        )
        counts = materialize(
            affected_keys.join(
                _count_docs_per_key(retained_refs.unionByName(added_refs)),
                "key",
                "left",
            )
        )

        common_before = _filter_by_keys(self._common(), affected_keys).select("key")
        common_after = counts.filter(F.col("n_docs") >= self.min_docs).select("key")
        key_inserts = common_after.subtract(common_before).withColumn(
            "present", F.lit(True)
        )
        key_deletes = common_before.subtract(common_after).withColumn(
            "present", F.lit(False)
        )
        filters = materialize(
            cuckoo.apply_filter_changes(
                self.filters, key_inserts.union(key_deletes), self.shards
            )
        )
        delete_materialized(affected_keys)
        delta = {
            "doc_ids": doc_ids,
            "references": added_refs,
            "counts": counts,
            "filters": filters,
        }
        return self._with(delta)._with_room()

    def _with_room(self) -> Self:
        """Return the index, rebuilding its filters if the common keys exceed shard capacity."""
        required_shards = self._common().count() // cuckoo.SHARD_CAPACITY + 1
        if required_shards <= self.shards:
            return self
        shards = max(required_shards, 2 * self.shards)
        keys = self._common().select("key", F.lit(True).alias("present"))
        filters = materialize(
            cuckoo.apply_filter_changes(self.filters.limit(0), keys, shards)
        )
        return replace(self, filters=filters, shards=shards, loaded_from=())


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Index documents and drop their common lines in a single call; see `LineIndex.drop_lines`."""
    return LineIndex.build(docs, min_chars, min_docs).drop_lines(docs)


def restore_lines(deduplicated: DataFrame) -> DataFrame:
    """Restore the original `text` from the output of `LineIndex.drop_lines`."""
    lines_sql = """
        sort_array(concat(dropped, zip_with(
            array_except(sequence(0, int(n_lines) - 1), dropped.line_no),
            slice(split(text, '\n'), 1, int(n_lines) - size(dropped)),
            (line_no, line) -> named_struct('line_no', line_no, 'line', line))))
    """
    text = F.expr(f"array_join({lines_sql}.line, '\n')")
    return deduplicated.withColumn("text", text).drop("n_lines", "dropped")
