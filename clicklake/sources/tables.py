"""Warehouse tables as plain Parquet folders, merged when they are read.

A table is a folder of folders. A full build writes all rows into a new one; a
refresh writes only the rows it changed into another, named by its batch. Readers
start from the newest full build and let later changes take the place of the rows
they replace. So a small batch writes as much as it changes, whatever the size of
the table, and a folder counts only once Spark has marked it as complete. When
many changes have gathered, they are folded into a new full build.

A batch that is repeated after a failure finds what its earlier try had
completed and leaves it as it is. Nothing is ever removed here:
:meth:`TableStore.outdated` names the folders that no reader needs any more.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicklake.operators.versions import latest_version

_PART, _GONE, _NUMBER = "_part", "_gone", "_number"
_BUILD, _CHANGE = "build", "change"


@dataclass(frozen=True, order=True)
class Written:
    """One complete folder of a table, in the order of writing."""

    number: int
    kind: str
    batch: str
    path: str


class TableStore:
    """Parquet tables under one root folder; each table has one writer at a time.

    ``fold_after`` is how many changes may gather before they are folded in.
    """

    def __init__(self, spark: SparkSession, root: str, fold_after: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fold_after = fold_after
        self.batch = ""
        self._schemas: dict[str, StructType] = {}

    def begin(self, batch: str) -> None:
        """Name the batch that the next writes belong to; it may write each table once.

        What an earlier try of the same batch has completed is not written again.
        """
        self.batch = sha1(batch.encode()).hexdigest()[:12] + "." + re.sub(r"\W", "_", batch)[-40:]

    # -- folders -------------------------------------------------------------
    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _written(self, table: str) -> list[Written]:
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.location(table)}/*/_SUCCESS")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        folders = [status.getPath().getParent() for status in fs.globStatus(pattern) or ()]
        names = [(folder.getName().split("-"), folder.toString()) for folder in folders]
        return sorted(Written(int(number), kind, batch, path) for (number, kind, batch, _), path in names)

    def _state(self, table: str, before: bool = False) -> list[Written]:
        """The newest full build, where there is one, and the changes after it."""
        found = self._written(table)
        if before and self.batch:
            own = min((w.number for w in found if w.batch == self.batch), default=None)
            found = [w for w in found if own is None or w.number < own]
        builds = [i for i, w in enumerate(found) if w.kind == _BUILD]
        return found[builds[-1] if builds else 0 :]

    def outdated(self, table: str) -> list[str]:
        """Folders that the present state does not need, for a clean-up once no older reader or batch is running."""
        used = self._state(table)
        return [w.path for w in self._written(table) if w not in used]

    def folder(self, table: str) -> str:
        """One folder with all present rows, for readers that know nothing of changes; these are folded in first."""
        if len(self._state(table)) > 1 or self._state(table)[0].kind == _CHANGE:
            self.fold(table)
        return self._state(table)[0].path

    # -- reading -----------------------------------------------------------
    def exists(self, table: str, before: bool = False) -> bool:
        return bool(self._state(table, before))

    def _frame(self, written: Written) -> DataFrame:
        if written.path not in self._schemas:
            self._schemas[written.path] = self.spark.read.parquet(written.path).schema
        rows = self.spark.read.schema(self._schemas[written.path]).parquet(written.path)
        return rows.drop(_PART) if _PART in rows.columns else rows

    def read(self, table: str, before: bool = False) -> DataFrame:
        """The present rows of ``table``, or those from before the batch that is running."""
        state = self._state(table, before)
        if not state:
            raise FileNotFoundError(f"table {table!r} does not exist under {self.root}")
        build = self._frame(state.pop(0)) if state[0].kind == _BUILD else None
        if not state:
            return build
        frames = [self._frame(w).withColumn(_NUMBER, F.lit(w.number)) for w in state]
        rule = frames[-1].schema[_GONE].metadata
        columns = [c for c in frames[-1].columns if c not in (_GONE, _NUMBER)]
        changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
        if not rule["key"]:
            return _joined(build, changes.select(*columns))
        keys = changes.select(*rule["key"]).distinct()
        if rule["newest_by"]:
            older = build.join(keys, rule["key"], "left_semi").select(*columns) if build is not None else None
            changes = latest_version(_joined(older, changes.select(*columns)), rule["key"], rule["newest_by"])
        else:
            if len(frames) > 1:
                changes = changes.join(changes.groupBy(*rule["key"]).agg(F.max(_NUMBER).alias(_NUMBER)), [*rule["key"], _NUMBER])
            changes = changes.where(~F.col(_GONE)).select(*columns)
        if build is None:
            return changes
        kept = build.join(keys, rule["key"], "left_anti").select(*build.columns)
        return _joined(kept, changes)

    # -- writing -----------------------------------------------------------
    def _write(self, df: DataFrame, table: str, kind: str, batch: str, sort_by: Sequence[str], part: str | None = None) -> DataFrame:
        found = self._written(table)
        if not any(batch and w.batch == batch for w in found):
            number = found[-1].number + 1 if found else 1
            path = f"{self.location(table)}/{number:09d}-{kind}-{batch}-{uuid.uuid4().hex[:8]}"
            if sort_by:
                df = df.sortWithinPartitions(*sort_by)
            if part:
                # Without rows a partitioned folder has no file to tell its columns, so one
                # without rows comes first. Only the second write marks the folder as complete.
                columns = self.spark.createDataFrame([], df.schema).coalesce(1)
                columns.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
                parts = df.withColumn(_PART, F.col(part).cast("string")).sortWithinPartitions(_PART)
                parts.write.mode("append").partitionBy(_PART).parquet(path, compression="zstd")
            else:
                df.write.parquet(path, compression="zstd")
            if kind == _CHANGE and len(self._state(table)) > self.fold_after:
                self.fold(table)
        return self.read(table)

    def write(self, df: DataFrame, table: str, sort_by: Sequence[str] = (), partition_by: str | None = None) -> DataFrame:
        """Replace the whole table by ``df`` and return the stored table.

        Rows are sorted within each file by ``sort_by``, so Parquet's minimum and
        maximum can skip row groups on those columns.
        """
        return self._write(df, table, _BUILD, self.batch, sort_by, partition_by)

    def append(self, df: DataFrame, table: str) -> DataFrame:
        """Add rows to a table, creating it where it is missing."""
        return self._change(df, table, (), ())

    def upsert(self, df: DataFrame, table: str, key: Sequence[str], newest_by: Sequence[str] = ()) -> DataFrame:
        """Replace the rows whose key appears in ``df``; keep the others.

        With ``newest_by``, one row of each key stays instead: the greatest of the
        old and the new ones by these columns. Key columns must not be null.
        """
        return self._change(df, table, key, newest_by)

    def replace(self, df: DataFrame, table: str, column: str, values: Sequence[object]) -> DataFrame:
        """Replace the rows whose ``column`` is one of ``values``, also where ``df`` has none for it."""
        empty = StructType([df.schema[column]])
        cleared = self.spark.createDataFrame([(value,) for value in values], empty).withColumn(_GONE, F.lit(True))
        return self._change(df.withColumn(_GONE, F.lit(False)).unionByName(cleared, allowMissingColumns=True), table, [column], ())

    def _change(self, df: DataFrame, table: str, key: Sequence[str], newest_by: Sequence[str]) -> DataFrame:
        gone = F.col(_GONE) if _GONE in df.columns else F.lit(False)
        # the rule for reading travels with the rows, as metadata of the column
        marked = df.withColumn(_GONE, gone.alias(_GONE, metadata={"key": list(key), "newest_by": list(newest_by)}))
        return self._write(marked, table, _CHANGE, self.batch, key)

    def fold(self, table: str) -> DataFrame:
        """Write the present rows as a new full build, so that readers need no changes any more."""
        return self._write(self.read(table), table, _BUILD, "", ())


def _joined(first: DataFrame | None, second: DataFrame) -> DataFrame:
    return second if first is None else first.unionByName(second, allowMissingColumns=True)
