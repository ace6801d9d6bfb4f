"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caresheet.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def landed(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows once to the shared work folder and read them back.

    Later steps then read files that outlive the executors that made them,
    instead of repeating the work behind them.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def with_text_columns(rows: DataFrame, columns: str, compute: Callable[[pa.Array], list]) -> DataFrame:
    """``rows`` with new ``columns`` (as in a schema string) that ``compute`` derives from a batch of whole texts.

    All other columns pass through as they are; one that has the name of a new
    column is replaced.
    """
    new = StructType.fromDDL(columns)
    rows = rows.drop(*new.names)
    at = rows.columns.index("text")

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, compute(batch.column(at)))],
                                             [*batch.schema.names, *new.names])

    return rows.mapInArrow(added, StructType([*rows.schema.fields, *new.fields]))
