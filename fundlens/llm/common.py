"""Helpers shared by the corpus operators: table access, stored intermediates, text batches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.session import new_work_dir

# The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Scratch:
    """Intermediate tables of one run, stored in the shared folder of ``spark.checkpoint.dir``.

    A stored table cuts the lineage: losing an executor costs only the tasks it was running.
    ``drop`` removes a table that this object wrote and that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = new_work_dir(spark, purpose)
        self.written: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        if name in self.written:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.written.discard(name)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Inner join of rows with the one row of their group, where one group may hold most of the rows.

    ``groups`` is a stored table whose column ``size`` counts each group's rows.  Groups with at least a thousandth of
    all rows are at most 1,000, so they are broadcast and their rows stay where they are.  The rest is shuffled by key.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.broadcast(groups.filter(F.col(size) * 1000 >= total))
    rest = rows.join(large.select(*keys), keys, "left_anti").join(groups.filter(F.col(size) * 1000 < total), keys)
    return rows.join(large, keys).unionByName(rest)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def remainder(key: Column, divisor: int) -> Column:
    """CRC-32 of the key written as text, modulo ``divisor``: a split that never changes."""
    return F.crc32(key.cast("string").cast("binary")) % divisor


def text_blocks(batches: Iterator[pa.RecordBatch], column: int = 1, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts hold about ``most_bytes``, or one row."""
    for batch in batches:
        ends, size = 0, 0
        lengths = [0 if n is None else n for n in pa.compute.binary_length(batch.column(column)).to_pylist()]
        for i, n in enumerate(lengths):
            if size and size + n > most_bytes:
                yield batch.slice(ends, i - ends)
                ends, size = i, 0
            size += n
        if ends < len(lengths):
            yield batch.slice(ends)
