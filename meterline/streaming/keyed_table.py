"""A keyed result table on plain Parquet, upserted by micro-batches.

Update mode emits a group's full new value whenever it changes, so appending
would count a group twice. Each micro-batch therefore goes to a folder of its
own, and readers keep, per key, the row of the newest write. ``compact`` and
``correct`` write the whole table anew, which readers then start from (see
``meterline.writes``).

Batch ids restart with a new checkpoint, so a table and its checkpoint are
reset together.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.session import fs_and_path, list_dirs, path_exists
from meterline.writes import live_writes, next_state, write_name

#: A stream rewrites its table after this many batches, so that reads touch few files.
COMPACT_EVERY = 200


def latest_by_key(df: DataFrame, key: list[str] | tuple[str, ...], order: str = "batch_id") -> DataFrame:
    """Per key (nulls equal), the row with the greatest ``order`` value.

    ``max_by`` aggregates partially in every task before the shuffle, so a
    key written many times never gathers its rows in one place. The key comes
    from the grouping itself, so filters on it reach the scan.
    """
    rest = [c for c in df.columns if c not in key]
    latest = df.groupBy(*key).agg(F.max_by(F.struct(*rest), order).alias("_latest"))
    return latest.select(*[F.col(c) if c in key else F.col(f"_latest.{c}").alias(c) for c in df.columns])


def count_data_files(spark: SparkSession, path: str) -> int:
    """Data files under ``path`` (recursive; names starting with _ or . are
    metadata and not counted)."""
    fs, hpath = fs_and_path(spark, path)
    if not fs.exists(hpath):
        return 0
    it = fs.listFiles(hpath, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            n += 1
    return n


class KeyedTable:
    """A result table keyed by ``key``, fed by ``write_batch``."""

    def __init__(self, path: str, key: list[str] | tuple[str, ...], schema: T.StructType):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema
        # Writes of this object, which it may remove once a newer state stands for them.
        self._own: set[str] = set()

    def _folder(self, write: str) -> str:
        return f"{self.path}/write={write}"

    def _write(self, rows: DataFrame, write: str) -> None:
        rows.select(*self.schema.names).write.mode("overwrite").parquet(self._folder(write))
        self._own.add(write)

    def writes(self, spark: SparkSession) -> list[str]:
        """All finished writes."""
        names = [n.removeprefix("write=") for n in list_dirs(spark, self.path) if n.startswith("write=")]
        return [n for n in names if path_exists(spark, f"{self._folder(n)}/_SUCCESS")]

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch sink: store one micro-batch's changed rows.

        Empty batches are skipped; a retried batch id overwrites its own
        folder, so it changes nothing. A failed write raises and fails the
        query instead of committing a lost batch.
        """
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Counting takes one job; a search for the first row takes several, one after the other.
            if batch.count():
                self._write(batch, write_name(int(batch_id) + 1))
        finally:
            batch.unpersist()
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self.compact(batch.sparkSession)

    def history(self, spark: SparkSession) -> DataFrame:
        """Rows the current state is resolved from, each with its ``write``."""
        return self._rows(spark, live_writes(self.writes(spark)))

    def _rows(self, spark: SparkSession, writes: list[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("write", T.StringType(), True)])
        if not writes:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", self.path).parquet(*map(self._folder, writes))

    def current(self, spark: SparkSession) -> DataFrame:
        """The table's current rows: per key, the last write wins.

        A single write holds each key once, so its rows are read as they are.
        """
        writes = live_writes(self.writes(spark))
        rows = self._rows(spark, writes)
        return (rows if len(writes) < 2 else latest_by_key(rows, self.key, "write")).drop("write")

    def correct(self, rows: DataFrame, scope: list[str] | tuple[str, ...]) -> None:
        """Replace the current rows that share a value of ``scope`` with one of ``rows``.

        All others stay. Later micro-batches still win for the keys that they change.
        """
        spark = rows.sparkSession
        rows = rows.select(*self.schema.names)
        current = self.current(spark)
        replaced = rows.select(*scope).distinct()
        same = [current[c].eqNullSafe(replaced[c]) for c in scope]
        self._write(current.join(replaced, same, "left_anti").unionByName(rows), next_state(self.writes(spark)))

    def compact(self, spark: SparkSession) -> None:
        """Write the current rows as one state, unless nothing came after the last one.

        Writes that an earlier state stood for are removed if this object made
        them: no read that starts now needs them. Others may be deleted by hand.
        """
        before = self.writes(spark)
        live = live_writes(before)
        if len(live) < 2 and not self.read_cost(spark)[0]:
            return
        self._write(self.current(spark), next_state(before))
        for write in (set(before) - set(live)) & self._own:
            fs, hpath = fs_and_path(spark, self._folder(write))
            fs.delete(hpath, True)
            self._own.discard(write)

    def read_cost(self, spark: SparkSession) -> tuple[int, int, int]:
        """(batches, data files, rows) that a read of the current rows resolves."""
        live = live_writes(self.writes(spark))
        batches = [w for w in live if w == write_name(int(w.split(".")[0]))]
        return len(batches), sum(count_data_files(spark, self._folder(w)) for w in live), self.history(spark).count()


def keyed_table_for(df: DataFrame, path: str, key) -> KeyedTable:
    """A keyed table whose columns are those of ``df``."""
    return KeyedTable(path, key, T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields]))
