"""Stored tables whose updates rewrite only the parts they touch.

An expression over the rows, such as the month or a hash of the fund code, cuts a table into parts.  Each version of the
table is a short list of the folders that hold the parts.  An update reads the parts its rows fall in, writes their new
content to a fresh folder and stores the next list; all other parts keep their files.  A list counts once it is
written completely, so a killed update changes nothing, and earlier versions stay readable.

A list also names the last batch taken from each stream.  Rows and batch number become visible together, so a batch that
comes again after a restart is applied once.  Only one job at a time may update a table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.sources import versions as VS

PART = "stored_part"
LIST_SCHEMA = "part string, folder string, parts_by string, batches map<string,bigint>"


@dataclass
class PartList:
    """One version: the folder of each part, the expression that cuts the table, and each stream's last batch."""

    parts_by: str
    folders: dict[str, str]
    batches: dict[str, int]


def _part(parts_by: str):
    return F.coalesce(F.expr(parts_by).cast("string"), F.lit("none")).alias(PART)


def _write_parts(rows: DataFrame, root: str, parts_by: str) -> dict[str, str]:
    folder = os.path.join("files", uuid.uuid4().hex)
    path = os.path.join(root, folder)
    # Rebalancing gives each part few files and still splits one that is too large for a task.
    rows.select("*", _part(parts_by)).hint("rebalance", PART).write.partitionBy(PART).parquet(path)
    fs, written, _ = VS._hadoop_fs(rows.sparkSession, path)
    names = [s.getPath().getName() for s in fs.listStatus(written) if s.isDirectory()]
    return {name.removeprefix(f"{PART}="): os.path.join(folder, name) for name in names}


def _store_list(spark: SparkSession, root: str, parts: PartList) -> None:
    rows = [(None, None, parts.parts_by, parts.batches), *[(part, folder, None, None) for part, folder in parts.folders.items()]]
    VS.write_version(spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1), os.path.join(root, "versions"))


def part_list(spark: SparkSession, root: str, version: int | None = None) -> PartList:
    """The newest list of the table at ``root``, or that of an earlier ``version``."""
    lists = os.path.join(root, "versions")
    known = VS.list_versions(spark, lists)
    if not known or version not in (None, *known):
        raise FileNotFoundError(f"no complete version {version or ''} under {root}")
    # One row per part: few, however large the parts are.
    rows = spark.read.schema(LIST_SCHEMA).parquet(VS.version_path(lists, version or known[-1])).collect()
    head = next(r for r in rows if r["part"] is None)
    return PartList(head["parts_by"], {r["part"]: r["folder"] for r in rows if r["part"] is not None}, dict(head["batches"]))


def create_table(rows: DataFrame, root: str, parts_by: str) -> None:
    """Store ``rows`` as the first version; values of the SQL expression ``parts_by`` hold letters, digits and hyphens."""
    if VS.list_versions(rows.sparkSession, os.path.join(root, "versions")):
        raise FileExistsError(f"there is a table under {root}")
    _store_list(rows.sparkSession, root, PartList(parts_by, _write_parts(rows, root, parts_by), {}))


def _read_folders(spark: SparkSession, root: str, schema: T.StructType, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(root, f) for f in folders])


def read_table(spark: SparkSession, root: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """The table at ``root``, as of its newest or an earlier version."""
    return _read_folders(spark, root, schema, list(part_list(spark, root, version).folders.values()))


def update_table(spark: SparkSession, root: str, schema: T.StructType, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame],
                 stream: str | None = None, batch: int | None = None) -> bool:
    """Store ``merge(stored rows, rows)`` as the next version; only parts that ``rows`` fall in are read and written.

    So a merge that drops a fund's whole history needs a table cut by fund.  With a ``stream`` and its ``batch`` number,
    a batch that the table holds already is passed over.  Returns whether there is a new version.
    """
    now = part_list(spark, root)
    if stream is not None and now.batches.get(stream, -1) >= batch:
        return False
    rows = rows.persist()
    try:
        touched = {r[0] for r in rows.select(_part(now.parts_by)).distinct().collect()}
        if not touched and stream is None:
            return False
        stored = _read_folders(spark, root, schema, [f for part, f in now.folders.items() if part in touched])
        written = _write_parts(merge(stored, rows), root, now.parts_by) if touched else {}
    finally:
        rows.unpersist()
    if not written.keys() <= touched:
        raise ValueError("the merge gave rows in parts that the incoming rows don't touch")
    kept = {part: f for part, f in now.folders.items() if part not in touched}
    _store_list(spark, root, PartList(now.parts_by, kept | written, now.batches if stream is None else now.batches | {stream: batch}))
    return True
