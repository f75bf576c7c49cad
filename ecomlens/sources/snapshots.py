"""Stored tables in parts, of which each commit rewrites only those that change."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ecomlens.sources.sinks import read_or_none

PART = "part"
BUCKETS = 32
_APPLIED = "_applied"
_MANIFEST = f"version long, table string, {PART} string, folder string, schema string"


def bucket(*keys: str) -> Column:
    """One of BUCKETS parts for the rows of each key."""
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("string")


class SnapshotStore:
    """Tables under ``root`` that change together.

    A commit writes the parts that changed to new folders and then adds one file to the
    manifest. That file lists the folder of every part of every table, and the shard days
    applied so far. Readers follow the latest one, so they see the former tables until a commit
    is whole, and a crash at any step before leaves everything as it was. There is one writer at a time.
    Former folders stay until the caller's own retention removes them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _latest(self) -> tuple[int, dict[tuple[str, str], Row]]:
        """The number of the last commit and its entry per (table, part): one for each part and day."""
        try:
            commits = self.spark.read.schema(_MANIFEST).parquet(f"{self.root}/_manifest")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return 0, {}
            raise
        last = (commits.groupBy("version").agg(F.collect_list(F.struct("table", PART, "folder", "schema")).alias("entries"))
                       .orderBy(F.desc("version")).limit(1).collect())
        return (last[0].version, {(e["table"], e[PART]): e for e in last[0].entries}) if last else (0, {})

    def applied(self) -> set[dt.date]:
        """The shard days that commits have applied."""
        return {dt.date.fromisoformat(part) for table, part in self._latest()[1] if table == _APPLIED}

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame | None:
        """The current rows of ``table``, or of some of its parts; None if there are none."""
        wanted = None if parts is None else set(parts)
        found = [e for (name, part), e in self._latest()[1].items() if name == table and (wanted is None or part in wanted)]
        if not found:
            return None
        schema = StructType.fromJson(json.loads(found[-1].schema))
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{e.folder}" for e in found])

    def parts(self, table: str) -> list[str]:
        """The parts that ``table`` has now."""
        return [part for name, part in self._latest()[1] if name == table]

    def former_folders(self) -> list[str]:
        """Folders of earlier commits that no current table reads any more, for the caller's retention."""
        version, entries = self._latest()
        if not version:
            return []
        commits = self.spark.read.schema(_MANIFEST).parquet(f"{self.root}/_manifest")
        ever = {r[0] for r in commits.filter("folder != ''").select("folder").distinct().collect()}
        return sorted(f"{self.root}/{folder}" for folder in ever - {e.folder for e in entries.values()})

    def commit(self, tables: dict[str, DataFrame], applied: Iterable[dt.date] = (), cleared: dict[str, Iterable[str]] | None = None,
               in_place: Iterable[str] = ()) -> None:
        """Replace the parts that occur in ``tables``, whose rows name theirs in the column PART,
        and record ``applied`` days. Parts in ``cleared`` lose their former rows even if ``tables`` has none for them.
        Rows of the tables ``in_place`` are written by the tasks that hold them: none is sent, but a part has a file from each."""
        version, entries = self._latest()
        for name, parts in (cleared or {}).items():
            for part in parts:
                entries.pop((name, part), None)
        for name, rows in tables.items():
            folder = f"{name}/{uuid.uuid4().hex}"
            # Small parts share a task and large ones are spread over several.
            (rows if name in in_place else rows.hint("rebalance", PART)).write.partitionBy(PART).parquet(f"{self.root}/{folder}")
            written = read_or_none(self.spark, f"{self.root}/{folder}")
            if written is not None and PART in written.columns:
                found = written.select(F.col(PART).cast("string")).distinct().collect()
                schema = rows.drop(PART).schema.json()
                entries |= {(name, r[0]): Row(table=name, part=r[0], folder=f"{folder}/{PART}={r[0]}", schema=schema) for r in found}
        entries |= {(_APPLIED, day.isoformat()): Row(table=_APPLIED, part=day.isoformat(), folder="", schema="") for day in applied}
        manifest = self.spark.createDataFrame([(version + 1, *entry) for entry in entries.values()], _MANIFEST)
        manifest.coalesce(1).write.mode("append").parquet(f"{self.root}/_manifest")
