"""Size-bounded stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    regexp_extract_all,
    when,
    xxhash64,
)

MAX_LABELS = 1000

_HASH_RANGE = 1 << 40
_OVERSAMPLING = 4
# Long texts are split so that a label's byte budget holds up to this many segments.
_NUM_SEGMENTS = 16


def sample_by_label(
    examples: DataFrame, sample_bytes: int, divisible: bool = False
) -> pa.Table:
    """Sample distinct (`label`, `text`) rows, splitting `sample_bytes` equally among the labels.

    A label's last text may exceed its budget, so the sample holds at most twice `sample_bytes`.
    A text larger than the whole per-label budget is split into segments if `divisible` is set,
    meaning its label applies to any part of it, and is skipped otherwise. Sampling is by text hash,
    so the result does not depend on row order, partitioning or duplicate rows.
    """
    size = octet_length("text")
    distinct = examples.select("label", xxhash64("text"), size.alias("size")).distinct()
    label_totals = distinct.groupBy("label").sum("size").take(MAX_LABELS + 1)
    if len(label_totals) > MAX_LABELS:
        raise ValueError(f"Cannot learn more than {MAX_LABELS} labels")
    if not label_totals:
        return examples.select("label", "text").limit(0).toArrow()
    label_budget = sample_bytes // len(label_totals)
    fractions = map_from_arrays(
        lit([label for label, _ in label_totals]),
        lit(
            [
                _OVERSAMPLING * label_budget / max(n_bytes, 1)
                for _, n_bytes in label_totals
            ]
        ),
    )
    if divisible:
        segments = regexp_extract_all(
            "text", lit(f"(?s).{{1,{label_budget // _NUM_SEGMENTS + 1}}}"), 0
        )
        parts = when(size > label_budget, segments).otherwise(array("text"))
        examples = examples.select("label", explode(parts).alias("text"))
    sample_key = pmod(xxhash64("text"), lit(_HASH_RANGE)) / _HASH_RANGE
    candidates = examples.where(
        (size <= label_budget) & (sample_key < fractions[col("label")])
    )
    cumulative_bytes = F.sum(size).over(
        Window.partitionBy("label").orderBy(sample_key, "text")
    )
    with_totals = (
        candidates.select("label", "text")
        .distinct()
        .withColumn("used", cumulative_bytes)
    )
    sample = with_totals.where(col("used") - size < label_budget).toArrow()
    return sample.sort_by([("label", "ascending"), ("used", "ascending")]).drop_columns(
        "used"
    )
