"""Tables that a job writes between its steps, and removes when it is done."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from socialrank.session import work_path


@contextmanager
def stored_steps(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes a table to the shared checkpoint folder and returns it as read from there.

    Unlike a checkpoint, a table read again has a known size.  Sizes estimated for joins of joins are
    multiplied each time, until planning takes longer than the work.  The tables are gone after the
    ``with`` block, so its result has to be stored elsewhere before.
    """
    folder = work_path(spark, name, unique=True)
    numbers = count()

    def stored(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield stored
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
