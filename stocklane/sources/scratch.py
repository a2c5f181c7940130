"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Nothing is kept on an executor's own disk, so losing an executor never loses a result.
"""

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from stocklane.errors import InputError
from stocklane.session import temporary_settings
from stocklane.sources.storage import Location, PathLike


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique scratch folder location."""
    return Location(spark, _get_scratch_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def resolve_folder_or_scratch(
    spark: SparkSession, folder: PathLike | None, prefix: str
) -> Location:
    """Return the location of ``folder``, or a new scratch folder if it is None."""
    return (
        new_scratch_folder(spark, prefix) if folder is None else Location(spark, folder)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to compute it once and truncate its lineage, for reuse or iteration."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, for large results: Parquet is compact and gives accurate sizes for join planning."""
    spark = df.sparkSession
    path = str(new_scratch_folder(spark, "table"))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files as each query ends, rather than at garbage collection."""
    return temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local sessions fall back to the SQL warehouse."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise InputError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            configured_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
        )
    return configured_dir or sc.getCheckpointDir()
