"""Shared helpers for document operators: text column casts, document keys and memory-bounded Python UDFs."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stocklane.sources.storage import PathLike
from stocklane.sources.tables import find_table, read_table

SLICE_SIZE = 2_000_000
"""Target number of text bytes or list elements processed in Python at a time. A larger value is never split."""

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(
    spark: SparkSession, corpus_dir: PathLike, table_name: str
) -> DataFrame:
    """Read a table from a corpus directory: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return read_table(spark, find_table(spark, corpus_dir, table_name))


def text_as_utf8(column_name: str = "text") -> Column:
    """Cast a text column to string, mapping null to empty and invalid UTF-8 to the replacement character."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def text_as_bytes(column_name: str = "text") -> Column:
    """Cast a text column to binary, mapping null to empty."""
    return F.coalesce(F.col(column_name).cast("binary"), F.lit(b""))


def document_key() -> Column:
    """Build a document join key that tolerates null or non-unique ids. Only duplicate rows share a key."""
    # Keep the hash nullable to match its stored schema. Casting between the two types would shuffle the texts.
    return F.struct(
        "doc_id",
        F.when(F.isnotnull("text"), F.xxhash64(text_as_bytes())).alias("text_hash"),
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Spark drops duplicates map-side, before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("_number", row_number).where("_number = 1").drop("_number")


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Iterate over consecutive slices of a text or list array, each about ``SLICE_SIZE`` bytes or elements."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    starts = np.unique(np.cumsum(sizes.fill_null(0)) // SLICE_SIZE, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def make_sliced_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap a function on Arrow arrays as a UDF that processes one slice at a time."""
    _limit_arrow_batch_size()

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield func(batch[batch_slice])

    # Prevent the optimizer from duplicating the UDF call in every filter and column that uses its result.
    return apply.asNondeterministic()


def make_scalar_udf(func: Callable, return_type: str) -> Callable[[Column], Column]:
    """Wrap a function on a single Python value as a UDF that is applied to each row."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return make_sliced_arrow_udf(
        lambda values: pa.array(map(func, values.to_pylist()), arrow_type), return_type
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator of tuples, a few thousand rows at a time."""
    _limit_arrow_batch_size()
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                yield from zip(
                    *(column.to_pylist() for column in batch.slice(start, 500).columns)
                )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(iter_rows(batches))
        while chunk := [row for _, row in zip(range(5000), results)]:
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(apply, schema)


def _limit_arrow_batch_size() -> None:
    """Cap Arrow batches at the size of two slices, unless the session already sets a limit.

    By default Spark sends 10,000 documents per batch and holds several copies of them in off-heap executor memory.
    """
    conf = SparkSession.active().conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, 2 * SLICE_SIZE)
