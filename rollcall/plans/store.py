"""A versioned store of attendance tables on any Hadoop-compatible file system.

Parquet tables cannot be updated in place, and a job must never overwrite a path
that another job may be reading.  So every write goes to a fresh folder and becomes
visible only through a commit:

* a snapshot table (cards, devices, statuses, calendar, students, classes, ...) is
  rewritten whole into ``<root>/<table>/v-<n>-<token>/``;
* the tap history grows by appended loads, ``<root>/taps/tap_date=<d>/load=<id>/``,
  partitioned by tap date; whenever ``MERGED_LOADS`` loads of one size class have gathered, they are
  written again as one, so readers meet few loads and files however often taps arrive;
* ``<root>/_log/<n>.json`` is the commit log.  Each entry holds the complete current
  state: the folder of every snapshot table, the committed tap loads, the ids of
  applied input batches and running outcome counts.  An entry is written under another
  name and renamed, so it is never seen half-written and two writers cannot both commit version ``n``.

Readers use the newest log entry only, so a job that dies before its commit leaves
nothing visible and a rerun starts from the last commit.  Tables that were never
written are read from the base folder the store was opened on, unchanged.  The
store never deletes anything; orphaned folders of failed attempts are inert.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.sources.tables import SCHEMAS, read_table, table_path

STORE_CONF = "rollcall.store.dir"
# raised by hand when stores of an earlier layout can no longer be read
STORE_FORMAT = 3
# loads of taps that are merged into one; each tap is written again once per such power of loads
MERGED_LOADS = 16


def store_base(spark: SparkSession) -> str:
    """Folder for stores: ``rollcall.store.dir`` if set, else ``spark.checkpoint.dir``.

    Both name shared storage on a cluster; nothing falls back to a machine-local folder."""
    base = (spark.conf.get(STORE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    if not base:
        raise RuntimeError(f"set {STORE_CONF} or spark.checkpoint.dir to a shared folder")
    return base.rstrip("/")


def store_for(spark: SparkSession, data_root: str, job: str) -> "TableStore":
    """The store a named job keeps for one data folder; jobs do not see
    each other's writes.  Production runs pass one shared ``TableStore`` to the jobs instead."""
    digest = hashlib.sha1(data_root.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{store_base(spark)}/rollcall-store/format-{STORE_FORMAT}/{digest}/{job}", data_root)


class TableStore:
    def __init__(self, spark: SparkSession, root: str, base_root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_root = base_root
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # --- commit log ---------------------------------------------------------------
    def _log_dir(self) -> str:
        return f"{self.root}/_log"

    def _entries(self) -> list[int]:
        p = self._Path(self._log_dir())
        if not self._fs.exists(p):
            return []
        out = []
        for st in self._fs.listStatus(p):
            name = st.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                out.append(int(name[:-5]))
        return sorted(out)

    def state(self) -> dict:
        """The newest committed state (an empty state before the first commit)."""
        entries = self._entries()
        if not entries:
            return {"version": 0, "tables": {}, "tap_loads": [], "batches": {}, "counters": {}}
        stream = self._fs.open(self._Path(f"{self._log_dir()}/{entries[-1]:010d}.json"))
        try:
            data = bytes(stream.readAllBytes())
        finally:
            stream.close()
        return json.loads(data.decode("utf-8"))

    def commit(self, state: dict) -> dict:
        """Publishes ``state`` as the next version; fails if another writer committed first."""
        new = dict(state)
        new["version"] = state.get("version", 0) + 1
        path = self._Path(f"{self._log_dir()}/{new['version']:010d}.json")
        written = self._Path(f"{self._log_dir()}/{uuid.uuid4().hex}.part")
        out = self._fs.create(written, False)
        try:
            out.write(bytearray(json.dumps(new, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        # the entry gets its name when it is complete; renaming fails where the name is taken
        sc, fs = self.spark.sparkContext, self.spark.sparkContext._jvm.org.apache.hadoop.fs
        context = fs.FileContext.getFileContext(written.getFileSystem(sc._jsc.hadoopConfiguration()).getUri(), sc._jsc.hadoopConfiguration())
        context.rename(written, path, sc._gateway.new_array(fs.Options.Rename, 0))
        return new

    # --- tables -------------------------------------------------------------------
    def table(self, name: str, state: dict | None = None) -> DataFrame:
        """Current content of a snapshot table, or of the tap history for ``'taps'``."""
        state = self.state() if state is None else state
        if name == "taps":
            return self._taps(state)
        path = state["tables"].get(name)
        if path is None:
            return read_table(self.spark, self.base_root, name)
        schema = SCHEMAS.get(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def write_snapshot(self, name: str, df: DataFrame, state: dict) -> dict:
        """Writes ``df`` as a new version folder of ``name``; returns the state to commit."""
        version = state.get("version", 0) + 1
        path = f"{self.root}/{name}/v-{version:06d}-{uuid.uuid4().hex[:8]}"
        schema = SCHEMAS.get(name)
        out = df.select(*[f.name for f in schema.fields]) if schema is not None else df
        out.write.mode("errorifexists").parquet(path)
        new = json.loads(json.dumps(state))
        new["tables"][name] = path
        return new

    def _taps(self, state: dict) -> DataFrame:
        """The base history plus the committed loads, with ``tap_date`` so that day filters
        prune the appended partitions."""
        cols = ["tap_id", "uid", "device_id", "tap_ts"]
        base = read_table(self.spark, self.base_root, "taps")
        loads = state.get("tap_loads", [])
        if not loads:
            return base
        if "tap_date" not in base.columns:
            base = base.withColumn("tap_date", F.to_date("tap_ts"))
        return base.select(*cols, "tap_date").unionByName(self._tap_loads(loads).select(*cols, "tap_date"))

    def _tap_loads(self, loads: list[str]) -> DataFrame:
        schema = T.StructType(SCHEMAS["taps"].fields + [T.StructField("tap_date", T.DateType()),
                                                        T.StructField("load", T.StringType())])
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/taps")
                .parquet(f"{self.root}/taps").filter(F.col("load").isin(loads)))

    def append_taps(self, new_taps: DataFrame, state: dict, load_id: str) -> dict:
        """Appends taps under one new load folder per tap date; existing files are never touched."""
        load = f"{load_id}-{uuid.uuid4().hex[:8]}"
        (new_taps.select("tap_id", "uid", "device_id", "tap_ts")
         .withColumn("tap_date", F.to_date("tap_ts")).withColumn("load", F.lit(load))
         .write.mode("append").partitionBy("tap_date", "load").parquet(f"{self.root}/taps"))
        new = json.loads(json.dumps(state))
        new["tap_loads"] = self._merge_loads(list(state.get("tap_loads", [])) + [load])
        return new

    def _merge_loads(self, loads: list[str]) -> list[str]:
        """Writes full size classes again as one load of the next class; ``<class>+<id>`` names such a load."""
        size = 0
        while True:
            same = [x for x in loads if (int(x.split("+")[0]) if "+" in x else 0) == size]
            if len(same) < MERGED_LOADS:
                return loads
            size += 1
            merged = f"{size}+{uuid.uuid4().hex[:12]}"
            (self._tap_loads(same).withColumn("load", F.lit(merged)).hint("rebalance", "tap_date")
             .write.mode("append").partitionBy("tap_date", "load").parquet(f"{self.root}/taps"))
            loads = [x for x in loads if x not in same] + [merged]

    def append_rows(self, name: str, df: DataFrame, state: dict, load_id: str) -> dict:
        """Appends rows of an append-only side table (quarantine, ledgers) as a committed load."""
        path = f"{self.root}/{name}/load={load_id}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        new = json.loads(json.dumps(state))
        new.setdefault("appends", {}).setdefault(name, []).append(path)
        return new

    def appended(self, name: str, state: dict | None = None) -> DataFrame | None:
        """All committed loads of an append-only side table, or None when there are none."""
        state = self.state() if state is None else state
        paths = state.get("appends", {}).get(name, [])
        return self.spark.read.parquet(*paths) if paths else None

    # --- day-partitioned tables ---------------------------------------------------------
    def day_table(self, name: str, schema, state: dict | None = None, days=None) -> DataFrame:
        """A table kept as one folder per day; each day's folder is replaced as a whole.

        ``days`` (ISO date texts) limits the read to those days' folders."""
        state = self.state() if state is None else state
        folders = state.get("days", {}).get(name, {})
        if days is not None:
            folders = {d: p for d, p in folders.items() if d in set(days)}
        paths = sorted(folders.values())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def has_days(self, name: str, state: dict) -> bool:
        return name in state.get("days", {})

    def replace_days(self, name: str, df: DataFrame, state: dict, day_col: str = "day") -> dict:
        """Writes ``df`` (complete content of every day it contains) as the new folders of those
        days; the days it does not contain keep their current folder."""
        version = f"v-{state.get('version', 0) + 1:06d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{version}"
        # a day's rows come together, so that it is one file rather than one per task, but a day too
        # large for one task is split; the rows are kept for the day list that follows the write
        out = df.withColumn("_part", F.date_format(F.col(day_col), "yyyy-MM-dd")).hint("rebalance", "_part").persist()
        try:
            out.write.mode("errorifexists").partitionBy("_part").parquet(path)
            days = [r[0] for r in out.select("_part").distinct().collect()]
        finally:
            out.unpersist()
        new = json.loads(json.dumps(state))
        table = new.setdefault("days", {}).setdefault(name, {})
        for d in days:
            table[d] = f"{path}/_part={d}"
        return new

    def source_path(self, name: str) -> str:
        return table_path(self.base_root, name)
