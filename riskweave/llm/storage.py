"""Tables in and out: inputs by name, intermediate results that outlive lost executors, added columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.session import ensure_checkpoint_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the session's checkpoint folder and read it back.

    Later stages start from the written files, so a lost executor never forces the earlier
    stages to run again, and values such as row numbers can't change between two reads.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def append_columns(df: DataFrame, text_col: str, make: Callable[[pa.Array], dict[str, pa.Array]], added: str) -> DataFrame:
    """``df`` with columns that ``make`` computes from whole batches of its text column (nulls arrive as "").

    ``added`` is their schema, such as ``"score double"``.  A column of ``df`` with one of these names is replaced.
    """
    new = StructType.fromDDL(added)
    kept = df.select([F.col(f"`{c}`") for c in df.columns if c not in new.names])
    text = kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = make(pc.fill_null(batch.column(text).cast(pa.string()), ""))
                yield pa.RecordBatch.from_arrays([*batch.columns, *(values[n] for n in new.names)], [*batch.schema.names, *new.names])

    return kept.mapInArrow(run, StructType(kept.schema.fields + new.fields))
