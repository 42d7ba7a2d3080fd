"""Exact groups of near duplicates, by a pigeonhole join of parity sketches.

1. Identical texts become one node.
2. Nodes are joined on the blocks of their sketches. Similar nodes share so many blocks that each
   may leave out its commonest, such as those made by boilerplate. A block that is left is a bucket.
3. Nodes that share buckets are gathered in tiles of bounded size, and verified there. A tile
   returns only enough links to connect its groups.
4. A bucket that still spans several tiles and several groups is finished by letting its tiles meet
   in pairs. So no link is lost, and no step lists the pairs of a group or holds one in a task.
5. Only to count or list all links, each group is cut into tiles anew, and those that share a bucket
   meet in pairs. Two nodes are compared in one meeting only.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    equal_null,
    explode,
    greatest,
    isnull,
    least,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sha2,
    shiftright,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from quarterhouse.llm.frames import (
    attach,
    map_texts,
    checkpoint_to_scratch,
    text,
    with_fields,
)
from quarterhouse.llm.parity import SimilarPairs, JaccardSimilarity
from quarterhouse.llm.texts import chunks
from quarterhouse.operators.components import connected_components
from quarterhouse.operators.joins import join_totals

# Fixed overhead added to each node's shingle count, which bounds the number of nodes per tile.
_NODE_WEIGHT = 200


def group_similar(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_weight: int = 1_000_000,
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the minimum `doc_id` in the row's connected component.

    Each text is represented by its distinct `width`-word shingles, with A-Z lowercased; a shorter
    text becomes a single shingle. Two documents are linked if their Jaccard similarity is at least
    `threshold`. Texts without words are never linked. Rows with a null id are linked as usual but
    never supply the component id, and texts that share an id are treated as separate documents.
    Shingles are compared by 64-bit hash. A task verifies about `tile_weight` shingles at a time.
    Transitively implied edges are skipped, so a cluster of near duplicates takes linear work.

    Null texts have no words, and long texts are not truncated. Duplicate rows are preserved, and
    empty input gives empty output. Other columns pass through unless an output column replaces them.
    """
    nodes = _build_nodes(
        docs.select("doc_id", "text"), similarity := _build_similarity(width, threshold)
    )
    components = _find_components(
        nodes, _build_postings(nodes, similarity), similarity, tile_weight
    )
    return _with_membership(docs, _with_component_min_id(nodes, components))


def count_similar(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_weight: int = 1_000_000,
) -> DataFrame:
    """Extend `group_similar` with `n_links`, the count of other similar or identical rows.

    Every edge between distinct texts is verified, so runtime is quadratic in the size of the largest
    near-duplicate cluster, although task size stays bounded. Exact duplicates add no comparisons.
    """
    nodes = _build_nodes(
        docs.select("doc_id", "text"), similarity := _build_similarity(width, threshold)
    )
    postings = _build_postings(nodes, similarity)
    components = _find_components(nodes, postings, similarity, tile_weight)
    counts = checkpoint_to_scratch(
        _count_similar_rows(
            _pairings(nodes, postings, components, tile_weight), similarity
        )
    )
    labelled = _with_component_min_id(nodes, components).join(counts, "node", "left")
    n_links = col("copies") - 1 + coalesce("linked", lit(0))
    return _with_membership(docs, labelled.withColumn("n_links", n_links), "n_links")


def drop_similar(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_weight: int = 1_000_000,
) -> DataFrame:
    """Drop near duplicates, keeping the lowest-id row of each `group_similar` component unchanged.

    Null ids sort last, and duplicate rows are reduced to one. Rows without words are all kept.
    """
    nodes = _build_nodes(docs, similarity := _build_similarity(width, threshold))
    components = _find_components(
        nodes, _build_postings(nodes, similarity), similarity, tile_weight
    )
    labelled = _with_component_min_id(nodes, components)
    duplicates = checkpoint_to_scratch(
        labelled.where(col("digest") != col("least.digest")).select("node")
    )
    deduplicated = nodes.join(duplicates, "node", "left_anti").select("row.*")
    return deduplicated.unionByName(docs.where(~_has_words()))


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_weight: int = 1_000_000,
) -> DataFrame:
    """Return the pairs behind `group_similar` as `doc_id`, `other_id` and `jaccard` similarity.

    Identical texts are represented by their minimum id. Each pair of distinct, similar texts is
    listed once, so a cluster of n texts can produce up to n(n - 1)/2 pairs.
    """
    nodes = _build_nodes(
        docs.select("doc_id", "text"), similarity := _build_similarity(width, threshold)
    )
    postings = _build_postings(nodes, similarity)
    components = _find_components(nodes, postings, similarity, tile_weight)
    pairs = _list_similar_pairs(
        _pairings(nodes, postings, components, tile_weight), similarity
    )
    ids = nodes.select("node", "row.doc_id")
    for node_col, id_col in {"one": "doc_id", "other": "other_id"}.items():
        pairs = pairs.join(ids.toDF(node_col, id_col), node_col)
    return pairs.select("doc_id", "other_id", "jaccard")


def _build_similarity(width: int, threshold: float) -> JaccardSimilarity:
    if not 0.1 <= threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be between 0.1 and 1, and the width positive"
        )
    return JaccardSimilarity(width, Fraction(threshold).limit_denominator(10_000))


def _has_words() -> Column:
    return text().rlike(r"\S")


def _digest() -> Column:
    return unhex(sha2(text(), 256)).alias("digest")


def _build_nodes(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Build one `node` per distinct non-blank text: `digest`, first `row`, `copies`, `n_shingles`."""
    tiebreaker = to_json(struct("*").dropFields("text"))
    first_row = min_by(
        struct("*"), struct(isnull("doc_id"), "doc_id", tiebreaker)
    ).alias("row")
    distinct = (
        docs.where(_has_words())
        .groupBy(_digest())
        .agg(first_row, count("*").alias("copies"))
    )
    sizes = map_texts(
        lambda texts: [similarity.sets(texts).sizes], "n_shingles long", _node_text()
    )
    return checkpoint_to_scratch(
        with_fields(distinct, sizes).withColumn("node", monotonically_increasing_id())
    )


def _node_text() -> Column:
    return make_valid_utf8(col("row.text").cast("string")).alias("text")


def _with_component_min_id(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add `least`, the `doc_id` and `digest` of the lowest-id document in each node's component."""
    labelled = _assign_components(nodes, components)
    sort_key = struct(isnull("row.doc_id"), col("row.doc_id"), "digest").alias("rank")
    labelled = checkpoint_to_scratch(
        labelled.select("node", "digest", "n_shingles", "copies", "component", sort_key)
    )
    min_keys = labelled.groupBy("component").agg(F.min("rank").alias("least"))
    return join_totals(labelled, min_keys, ["component"])


def _with_membership(
    docs: DataFrame, labelled: DataFrame, *count_cols: str
) -> DataFrame:
    """Join each node's `component_id` and counts to its rows. Unmatched rows are singletons."""
    min_id = col("least.doc_id").alias("component_id")
    joined = attach(
        docs, labelled.select("digest", "n_shingles", min_id, *count_cols), [_digest()]
    )
    filled_counts = {
        name: coalesce(name, lit(0)) for name in ("n_shingles", *count_cols)
    }
    return joined.withColumns(
        {**filled_counts, "component_id": coalesce("component_id", "doc_id")}
    )


def _weight() -> Column:
    return (col("n_shingles") + _NODE_WEIGHT).alias("weight")


def _find_components(
    nodes: DataFrame,
    postings: DataFrame,
    similarity: JaccardSimilarity,
    tile_weight: int,
) -> DataFrame:
    """Return the connected `component` of each linked `node`."""
    candidates = checkpoint_to_scratch(
        nodes.select("node", _weight(), _node_text()).join(
            _assign_anchor_pivots(postings), "node"
        )
    )

    # An anchor that spans several tiles is partitioned twice, with different hash seeds, to connect
    # the components found in each tile.
    tiled = _with_slice_count(candidates, ["home"], tile_weight)
    tiled = tiled.withColumns(
        {"tile": _tile_id("home", deal=0), "component": col("node")}
    )
    tile_ids = explode(array_distinct(array("tile", _tile_id("home", deal=1))))
    edges = checkpoint_to_scratch(
        _verify(tiled.withColumn("meeting", tile_ids), similarity)
    )
    components = connected_components(edges, "node", "component")

    labelled = _assign_components(tiled.drop("component", "slices"), components)
    comparison_groups = _assign_comparison_groups(
        postings, checkpoint_to_scratch(labelled.drop("text")), tile_weight
    )
    if comparison_groups.isEmpty():
        return components
    cross_tile_edges = checkpoint_to_scratch(
        _verify(labelled.join(comparison_groups, "node"), similarity)
    )
    return connected_components(
        components.unionByName(cross_tile_edges), "node", "component"
    )


def _build_postings(nodes: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Build an inverted index from shared `bucket` to `node`, with the minimum node as `pivot`."""

    def generate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunks(batch["text"])
        ):
            sets = similarity.sets(chunk["text"])
            node_ids = chunk["node"].to_numpy()
            for use_lower_band in (False, True):
                rows, keys, spare = similarity.blocks(sets, use_lower_band)
                sketch_ids = 2 * node_ids[rows] + use_lower_band
                yield pa.record_batch(
                    {"bucket": keys, "sketch": sketch_ids, "spare": spare}
                )

    blocks = nodes.select("node", _node_text())
    blocks = blocks.mapInArrow(generate_blocks, "bucket long, sketch long, spare long")
    shared_buckets = checkpoint_to_scratch(
        blocks.groupBy("bucket").count().where(col("count") > 1)
    )
    frequency_window = Window.partitionBy("sketch").orderBy(desc("count"), "bucket")
    ranked = blocks.join(shared_buckets, "bucket").withColumn(
        "rank", row_number().over(frequency_window)
    )
    postings = ranked.where(col("rank") > col("spare"))
    postings = checkpoint_to_scratch(
        postings.select("bucket", shiftright("sketch", 1).alias("node"))
    )
    buckets = postings.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    return checkpoint_to_scratch(
        join_totals(postings, buckets.where("n > 1").drop("n"), ["bucket"])
    )


def _assign_anchor_pivots(postings: DataFrame) -> DataFrame:
    """Assign each node an anchor (`home`): the minimum pivot within two hops.

    Most nodes in a cluster get the same anchor.
    """
    neighbours = checkpoint_to_scratch(postings.select("node", "pivot").distinct())
    min_pivots = neighbours.groupBy("node").agg(F.min("pivot")).toDF("pivot", "home")
    two_hop_pivots = join_totals(neighbours, min_pivots, ["pivot"])
    return two_hop_pivots.groupBy("node").agg(F.min("home").alias("home"))


def _with_slice_count(nodes: DataFrame, key: list[str], tile_weight: int) -> DataFrame:
    """Add `slices`, the number of tiles needed for the total node weight of each key."""
    slice_count = ceil(F.sum("weight") / tile_weight).alias("slices")
    return join_totals(nodes, nodes.groupBy(*key).agg(slice_count), key)


def _tile_id(*key: str, deal: int) -> Column:
    """Hash the salted key to a tile id. `deal` seeds the salt; single-slice keys ignore it."""
    salt = pmod(xxhash64("node", lit(deal)), col("slices"))
    return xxhash64(*key, salt, when(col("slices") > 1, deal))


def _assign_comparison_groups(
    postings: DataFrame, labelled: DataFrame, tile_weight: int
) -> DataFrame:
    """Assign each `node` to comparison groups (`meeting`) with the other components in its buckets.

    Large components get dedicated tiles, and tiles of the same component are never paired.
    """

    def has_multiple_values(column: str) -> Column:
        return F.min(column) != F.max(column)

    is_unresolved = (
        has_multiple_values("tile") & has_multiple_values("component")
    ).alias("open")
    unresolved = postings.join(labelled, "node").groupBy("bucket").agg(is_unresolved)
    unresolved = checkpoint_to_scratch(unresolved.where("open").drop("open"))
    if unresolved.isEmpty():
        return unresolved
    postings = checkpoint_to_scratch(postings.join(unresolved, "bucket"))

    candidates = _with_slice_count(
        labelled.join(postings, "node", "left_semi"), ["component"], tile_weight
    )
    is_large = col("slices") > 1
    partition_key = when(is_large, col("component")).otherwise(col("home"))
    key_cols = {"large": is_large, "party": partition_key}
    candidates = _with_slice_count(
        candidates.withColumns(key_cols).drop("slices"), list(key_cols), tile_weight
    )
    candidates = candidates.select(
        "node", "component", _tile_id(*key_cols, deal=0).alias("tile")
    )
    tiled_postings = checkpoint_to_scratch(postings.join(candidates, "node"))

    # Join each node to the other components first, then to their tiles. This avoids pairing the
    # nodes of a very large component with that component's own tiles.
    tile_component = when(~has_multiple_values("component"), F.min("component")).alias(
        "rival"
    )
    tiles = checkpoint_to_scratch(
        tiled_postings.groupBy("bucket", col("tile").alias("other_tile")).agg(
            tile_component
        )
    )
    comparisons = join_totals(
        tiled_postings, tiles.select("bucket", "rival").distinct(), ["bucket"]
    )
    comparisons = comparisons.where(~equal_null("rival", "component"))
    comparisons = join_totals(comparisons, tiles, ["bucket", "rival"])
    group_id = xxhash64(least("tile", "other_tile"), greatest("tile", "other_tile"))
    return checkpoint_to_scratch(
        comparisons.select("node", group_id.alias("meeting")).distinct()
    )


def _verify(candidates: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Merge components per comparison group, mapping old labels (`node`) to their new `component`."""

    def merge_components(group: pa.Table) -> pa.Table:
        old_labels = group["component"].to_numpy()
        new_labels = similarity.merge(similarity.sets(group["text"]), old_labels)
        _, first_indices = np.unique(old_labels, return_index=True)
        changed = first_indices[old_labels[first_indices] != new_labels[first_indices]]
        return pa.table({"node": old_labels[changed], "component": new_labels[changed]})

    comparison_groups = candidates.select("meeting", "component", "text").groupBy(
        "meeting"
    )
    return comparison_groups.applyInArrow(merge_components, "node long, component long")


def _pairings(
    nodes: DataFrame, postings: DataFrame, components: DataFrame, tile_weight: int
) -> GroupedData:
    """Group linked nodes by component and (`low`, `high`) tile pair, including self-pairs.

    A node is paired with another tile only if they share a bucket, which keeps long chains cheap.
    """
    roots = components.select(col("component").alias("node"), "component")
    linked = nodes.join(components.unionByName(roots).distinct(), "node")
    members = checkpoint_to_scratch(
        linked.select("node", "component", "copies", _weight(), _node_text())
    )
    tiled = _with_slice_count(
        members.select("node", "component", "weight"), ["component"], tile_weight
    )
    tiled = checkpoint_to_scratch(
        tiled.withColumn("tile", pmod(xxhash64("node"), col("slices")))
    )

    assignments = tiled.select("node", "tile", col("tile").alias("other_tile"))
    if not (multi_tile := tiled.where(col("slices") > 1)).isEmpty():
        tiled_postings = checkpoint_to_scratch(
            postings.join(multi_tile, "node").select(
                "node", "bucket", "component", "tile"
            )
        )
        tiles = tiled_postings.groupBy("bucket", "component").agg(
            collect_set("tile").alias("tiles")
        )
        candidate_tiles = join_totals(tiled_postings, tiles, ["bucket", "component"])
        candidate_tiles = candidate_tiles.select(
            "node", "tile", sort_array("tiles").alias("tiles")
        ).distinct()
        assignments = assignments.union(
            candidate_tiles.select("node", "tile", explode("tiles"))
        ).distinct()
    pair_cols = {
        "low": least("tile", "other_tile"),
        "high": greatest("tile", "other_tile"),
    }
    return (
        members.join(assignments, "node")
        .withColumns(pair_cols)
        .groupBy("component", *pair_cols)
    )


def _find_similar_pairs(
    tile_pair: pa.Table, similarity: JaccardSimilarity
) -> Iterator[SimilarPairs]:
    low, high = (tile_pair[name][0].as_py() for name in ("low", "high"))
    left_mask = None if low == high else tile_pair["tile"].to_numpy() == low
    return similarity.links(similarity.sets(tile_pair["text"]), left_mask)


def _count_similar_rows(
    tile_pairs: GroupedData, similarity: JaccardSimilarity
) -> DataFrame:
    """Count similar, non-identical rows per `node` as `linked`, without shuffling the pairs."""

    def count_links(tile_pair: pa.Table) -> pa.Table:
        copies = tile_pair["copies"].to_numpy()
        link_counts = np.zeros(len(tile_pair), np.int64)
        for i, matches, _ in _find_similar_pairs(tile_pair, similarity):
            link_counts[i] += copies[matches].sum()
            link_counts[matches] += copies[i]
        return pa.table({"node": tile_pair["node"], "linked": link_counts})

    partial_counts = tile_pairs.applyInArrow(count_links, "node long, linked long")
    return partial_counts.groupBy("node").agg(F.sum("linked").alias("linked"))


def _list_similar_pairs(
    tile_pairs: GroupedData, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each pair of similar nodes (`one`, `other`) with its `jaccard` similarity."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_pair = pa.Table.from_batches(batches)
        node_ids = tile_pair["node"].to_numpy()
        for i, matches, jaccard in _find_similar_pairs(tile_pair, similarity):
            left_ids = np.full(len(matches), node_ids[i])
            yield pa.record_batch(
                {"one": left_ids, "other": node_ids[matches], "jaccard": jaccard}
            )

    return tile_pairs.applyInArrow(
        generate_pairs, "one long, other long, jaccard double"
    )


def _assign_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))
