"""Shared plumbing of the text jobs: reading tables, Arrow tasks over rows, and written stage tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tomelab.session import work_dir
from tomelab.sources.tables import table_path

# Rows handled at once inside a task, so that Python holds few texts however large a batch is.
ROWS_AT_ONCE = 256


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def write_stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps start from the written rows: nothing is computed twice, and a lost
    executor costs only its own tasks.  Each call takes a folder of its own.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_columns(df: DataFrame, make: Callable[[], Callable[..., dict[str, list]]], schema: str) -> DataFrame:
    """Map rows through Python in Arrow batches.

    ``make`` runs once in each task and returns a function that takes the input columns
    as lists (strings as UTF-8 bytes) and returns the output columns as lists.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                columns = [as_bytes(c).to_pylist() for c in part.columns]
                out = convert(*columns)
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)


def as_bytes(column: pa.Array) -> pa.Array:
    if pa.types.is_string(column.type):
        return column.cast(pa.binary())
    return column.cast(pa.large_binary()) if pa.types.is_large_string(column.type) else column
