"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

An item that shares a key with a document window (see `containment`) is verified exactly against the
whole document. A small benchmark's index is sent to every task, which avoids a shuffle. A large
benchmark's index is a table that is joined to the document keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    size,
    sort_array,
    struct,
)

from quarterhouse.llm.containment import (
    ContainmentIndex,
    KeyFilter,
    ContainmentRule,
    Sketcher,
)
from quarterhouse.llm.frames import (
    DOCUMENT_KEY,
    attach,
    document_key,
    ignoring_extras,
    map_texts,
    checkpoint_to_scratch,
    text,
    with_fields,
)
from quarterhouse.llm.texts import RaggedArray, counts_to_bounds

_SKETCH_SCHEMA = "keys array<long>, shingles array<long>"


@ignoring_extras
def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-4,
    index_bytes: int = 16 << 20,
    short_item_cover: float = 0.0,
) -> DataFrame:
    """Add `items`: the `item_id` and `containment` of each matching benchmark item, sorted by id.

    `benchmark` must have `item_id` and `text` columns. Words are lowercased runs of letters and
    digits, or single characters in scripts written without spaces. Containment is the fraction of
    an item's distinct `width`-word shingles found in the document, and must be at least
    `threshold`. The false negative probability is at most `miss_rate`, wherever those shingles
    occur. An item with fewer than `width` words matches, with a containment of 1, if its words
    appear consecutively and make up at least `short_item_cover` of the text's words. Items without
    words never match, and duplicate items count once.

    A benchmark of up to `index_bytes` is sent to the tasks. A larger one is joined, with the same
    result, and only a Bloom filter of that size is sent. Either way, each text is searched once.

    Null texts and items have no words, and long ones are not truncated. Duplicate rows get
    identical results, empty input gives empty output, and an empty benchmark gives empty lists.
    Other columns pass through, except that an existing `items` column is replaced.
    """
    rule = ContainmentRule(width, threshold, miss_rate, short_item_cover)
    items = benchmark.select("item_id", text().alias("text")).distinct()
    if (items.agg(F.sum(octet_length("text") + 16)).first()[0] or 0) > index_bytes:
        matches = _join_items(docs, checkpoint_to_scratch(items), rule, index_bytes)
        return attach(docs, matches).withColumn("items", coalesce("items", array()))

    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"items array<struct<item_id: {id_type}, containment: double>>"
    match_struct = map_texts(
        ContainmentIndex(items.toArrow(), rule).search, schema, text()
    )
    return with_fields(docs, match_struct).withColumn("items", sort_array("items"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop rows in which `find_items` finds a match, leaving the other rows unchanged.

    Short phrases can appear in any text by chance, so by default an item shorter than one shingle
    matches only if it makes up at least half of the text's words.
    """
    options = {"short_item_cover": 0.5, **options}
    annotated = find_items(
        docs.select(struct("*").alias("row"), "text"), benchmark, **options
    )
    return annotated.where(size("items") == 0).select("row.*")


def _join_items(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule, filter_bytes: int
) -> DataFrame:
    """Return the matching `items` by document key, omitting documents with no matches."""
    sketcher = _fit_sketcher(items, rule)

    def sketch_items(column: pa.Array) -> list[pa.Array]:
        shingle_sets = rule.shingles(column).as_sets()
        return [
            _to_list_array(sketcher.item_keys(column, shingle_sets)),
            _to_list_array(shingle_sets),
        ]

    items = with_fields(items, map_texts(sketch_items, _SKETCH_SCHEMA, text())).drop(
        "text"
    )
    items = checkpoint_to_scratch(
        items.withColumn("item", monotonically_increasing_id())
    )
    index = items.select("item", explode("keys").alias("key"))
    key_filter = _build_key_filter(index, filter_bytes)

    def sketch_texts(column: pa.Array) -> list[pa.Array]:
        shingles = rule.shingles(column)
        keys = sketcher.text_keys(column, shingles, key_filter)
        is_candidate = keys.sizes > 0
        candidate_shingles = RaggedArray(
            shingles.values[is_candidate[shingles.rows]],
            counts_to_bounds(shingles.sizes * is_candidate),
        )
        return [_to_list_array(keys), _to_list_array(candidate_shingles.as_sets())]

    texts = docs.select(*document_key(), "text")
    doc_sketches = with_fields(
        texts, map_texts(sketch_texts, _SKETCH_SCHEMA, text())
    ).drop("text")
    doc_sketches = checkpoint_to_scratch(doc_sketches.where(size("keys") > 0))
    candidates = doc_sketches.select(*DOCUMENT_KEY, explode("keys").alias("key")).join(
        index, "key"
    )
    candidates = checkpoint_to_scratch(candidates.drop("key").distinct())
    matches = _containments(candidates, doc_sketches, items).where(
        col("containment") >= rule.threshold
    )
    sorted_items = sort_array(collect_list(struct("item_id", "containment"))).alias(
        "items"
    )
    return checkpoint_to_scratch(matches.groupBy(*DOCUMENT_KEY).agg(sorted_items))


def _fit_sketcher(items: DataFrame, rule: ContainmentRule) -> Sketcher:
    """Build a `Sketcher`, collecting one row per size partition and one per short-item width."""
    schema = "partition long, size long, words long"
    shapes = with_fields(items, map_texts(rule.shapes, schema, text())).where(
        "size + words > 0"
    )
    min_sizes = (
        shapes.groupBy("partition", "words").agg(F.min("size").alias("size")).toArrow()
    )
    return Sketcher(
        rule, *(min_sizes[name].to_numpy() for name in ("partition", "size", "words"))
    )


def _build_key_filter(index: DataFrame, size_bytes: int) -> KeyFilter:
    """Build a Bloom filter of every `key` in Spark, collecting at most one row per 64-bit word."""
    key_filter = KeyFilter(max(size_bytes, 8))
    bitmap = key_filter.cells.view("<i8")
    word_index = shiftright("key", 6).bitwiseAND(len(bitmap) - 1).alias("place")
    nonzero_words = index.groupBy(word_index).agg(
        expr("bit_or(shiftleft(1L, int(key & 63))) AS bits")
    )
    word_indices, bits = nonzero_words.toArrow().columns
    bitmap[word_indices.to_numpy()] = bits.to_numpy()
    return key_filter


def _containments(
    candidates: DataFrame, doc_sketches: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each candidate's `item_id` and `containment`.

    An item without shingles has already matched in full, so its containment is 1.
    """
    key_cols = list(DOCUMENT_KEY)
    item_shingles = candidates.join(items, "item").select(
        *key_cols, "item", "item_id", explode_outer("shingles").alias("shingle")
    )
    doc_shingles = doc_sketches.join(
        candidates.select(*key_cols).distinct(), key_cols, "left_semi"
    ).dropDuplicates(key_cols)
    doc_shingles = doc_shingles.select(
        *key_cols, explode("shingles").alias("shingle"), lit(True).alias("held")
    )
    is_present = col("held").isNotNull() | col("shingle").isNull()
    by_candidate = item_shingles.join(
        doc_shingles, [*key_cols, "shingle"], "left"
    ).groupBy(*key_cols, "item", "item_id")
    return by_candidate.agg((count_if(is_present) / count("*")).alias("containment"))


def _to_list_array(ragged: RaggedArray) -> pa.Array:
    return pa.ListArray.from_arrays(
        ragged.bounds.astype(np.int32), ragged.values.view(np.int64)
    )
