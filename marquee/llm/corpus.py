"""Shared helpers: reading the corpus and keeping intermediate tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir
from marquee.sources.tables import table_path

#: ASCII white space, as a regular-expression class body shared by the jobs that split on words.
SPACES = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def keep(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, never a recomputation
    of what led here.  Each call writes a new folder.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``keep``, for tables that nothing reads after the block: their folders are removed at its end."""
    paths: list[str] = []

    def keep_for_now(df: DataFrame) -> DataFrame:
        paths.append(f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}")
        df.write.parquet(paths[-1])
        return spark.read.schema(df.schema).parquet(paths[-1])

    try:
        yield keep_for_now
    finally:
        for name in paths:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def all_of(conditions: list[Column]) -> Column:
    """True when every condition is; true for none."""
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def grouped(texts: Iterable[str], most: int = 12_000_000) -> Iterator[list[str]]:
    """Successive texts of about ``most`` characters together, so that a task's memory stays bounded."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= most:
            yield some
            some, size = [], 0
    if some:
        yield some
