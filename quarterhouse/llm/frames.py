"""DataFrame helpers for adding operator results to documents and checkpointing intermediates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quarterhouse.llm.texts import CHUNK_BYTES, chunks
from quarterhouse.session import PARQUET_OPTIONS, scratch_folder

DOCUMENT_KEY = ("_doc_order", "_text_hash")

_INPUT_COLUMNS = ("doc_id", "text", "lang")
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_DOC_ID = 2**63 - 1


def text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_key() -> list[Column]:
    """Return the key that identifies and sorts documents: the ID (nulls last), then a text hash."""
    key_cols = [
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)),
        xxhash64("text"),
    ]
    return [column.alias(name) for column, name in zip(key_cols, DOCUMENT_KEY)]


def ignoring_extras(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Alias the extra columns of `docs` while an operator runs, to avoid column name collisions."""

    @wraps(operator)
    def wrapper(docs: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        alias_to_name = {
            f"_extra_{position}": name for position, name in enumerate(docs.columns)
        }
        input_names = (
            name if name.lower() in _INPUT_COLUMNS else alias
            for alias, name in alias_to_name.items()
        )
        result_df = operator(docs.toDF(*input_names), *args, **kwargs)
        output_names = set(result_df.columns) - alias_to_name.keys()
        result_df = result_df.drop(
            *(
                alias
                for alias, name in alias_to_name.items()
                if name.lower() in output_names
            )
        )
        return result_df.toDF(
            *(alias_to_name.get(name, name) for name in result_df.columns)
        )

    return wrapper


def with_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns.

    Uses a generator (`inline`) because Catalyst would copy a projection's expression into every
    filter on one of the fields and re-evaluate it there.
    """
    fields = inline(array(struct_col))
    return docs.drop(*docs.select(fields).columns).select("*", fields)


def with_steps(df: DataFrame, *steps: Mapping[str, Column | str]) -> DataFrame:
    """Add each step's columns, given as Column expressions or SQL strings.

    As in `with_fields`, each is evaluated once per row, even if a lambda references it or the rows
    are exploded later.
    """
    for step in steps:
        exprs = [
            expr(value) if isinstance(value, str) else value for value in step.values()
        ]
        alias_to_name = {f"_next{name}": name for name in step}
        df = df.select("*", inline(array(struct(*exprs))).alias(*alias_to_name))
        df = df.drop(*step).withColumnsRenamed(alias_to_name)
    return df


def map_texts(
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]],
    schema_ddl: str,
    text_col: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of `text_col` in an Arrow UDF and return a struct column.

    For each chunk, `func` must return one array per field in `schema_ddl`.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def to_struct_array(columns: Sequence) -> pa.Array:
        arrays = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in chunks(batch, chunk_bytes):
                yield to_struct_array(func(batch[row_slice]))

    return arrow_udf(process_batches, schema)(text_col)


@ignoring_extras
def attach(
    docs: DataFrame, results_df: DataFrame, key: Sequence[Column] | None = None
) -> DataFrame:
    """Left join `results_df`, which must have at most one row per `key`, onto `docs`.

    The join key defaults to `document_key`. Wrapping it in a struct forces a separate shuffle of
    `results_df` even after an aggregation, which Spark needs in order to split a skewed key.
    """
    key = key or document_key()
    key_names = docs.select(*key).columns
    keyed_results_df = results_df.withColumn("_key", struct(*key_names)).drop(
        *key_names
    )
    keyed_docs_df = docs.drop(*keyed_results_df.columns).withColumn(
        "_key", struct(*key)
    )
    return keyed_docs_df.join(keyed_results_df, "_key", "left").drop("_key")


def checkpoint_to_scratch(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared scratch storage and let Spark clean up its shuffle files.

    The checkpoint survives executor loss, and a job only needs enough disk for its largest step
    rather than for all steps combined.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'corpus')}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting or "true")
    try:
        df.write.options(**PARQUET_OPTIONS).parquet(path, compression="zstd")
    finally:
        if previous_setting is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
    return spark.read.schema(df.schema).parquet(path)
