"""Written stage tables in the shared work folder.

A stage is written to a fresh temporary folder and renamed into place only when the
write job has committed, so a reader sees a whole table or none. Stage folders are
keyed by a signature of the input files, so changed inputs never meet stale stages.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from biaslab.session import stage_root, work_root


class Workspace:
    """A folder of named parquet tables written atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def for_inputs(cls, spark: SparkSession, paths: Sequence[str], label: str = "analysis") -> "Workspace":
        """The workspace of an analysis over the given input files."""
        sig = input_signature(spark, paths)
        return cls(spark, f"{stage_root(spark)}/biaslab/{label}-{sig}")

    @classmethod
    def for_table(cls, spark: SparkSession, path: str, label: str, base: Sequence[str] = ()) -> "Workspace":
        """The workspace of what is gathered from the table at `path` over all its contents, now and
        later. It starts anew when the tables in `base` change."""
        place = hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:16]
        start = f"-{input_signature(spark, base)}" if base else ""
        return cls(spark, f"{stage_root(spark)}/biaslab/{label}-{place}{start}")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Workspace":
        """A new, empty workspace of its own."""
        return cls(spark, f"{work_root(spark)}/biaslab/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether the table is there with the marker that its write job leaves last."""
        return bool(self._fs.exists(self._Path(f"{self.path(name)}/_SUCCESS")))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Write `df` as table `name` unless a complete one is already there; return it."""
        if not self.exists(name):
            tmp = self.path(f"_tmp-{name}-{uuid.uuid4().hex[:12]}")
            writer = df.write.mode("errorifexists").option("compression", "zstd")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            # Times take 8 bytes here instead of 12. Other writes of the session keep their format.
            times = "spark.sql.parquet.outputTimestampType"
            usual = self.spark.conf.get(times)
            self.spark.conf.set(times, "TIMESTAMP_MICROS")
            try:
                writer.parquet(tmp)
            finally:
                self.spark.conf.set(times, usual)
            self._fs.mkdirs(self._Path(self.root))
            if not self._fs.rename(self._Path(tmp), self._Path(self.path(name))):
                # Another writer finished first; its table is complete, ours is discarded.
                self._fs.delete(self._Path(tmp), True)
        return self.read(name)

    def stage(
        self, name: str, build: Callable[[], DataFrame], partition_by: Sequence[str] | None = None
    ) -> DataFrame:
        """The written table `name`, building and writing it first when missing."""
        if self.exists(name):
            return self.read(name)
        return self.write(build(), name, partition_by)

    def names(self) -> list[str]:
        p = self._Path(self.root)
        if not self._fs.exists(p):
            return []
        out = []
        for st in self._fs.listStatus(p):
            n = st.getPath().getName()
            if not n.startswith("_"):
                out.append(n)
        return sorted(out)


def written(df: DataFrame) -> DataFrame:
    """`df` written to the work folder and read back.

    Later plans start from the table, and a join with it can split a hot key of the other side,
    which a join with a grouped result in the same plan cannot.
    """
    return Workspace.fresh(df.sparkSession, "part").write(df, "rows")


def add_new_rows(
    spark: SparkSession, folder: str, rows: DataFrame, keys: Sequence[str], partition_by: Sequence[str] | None = None
) -> DataFrame:
    """The table at `folder` with those of `rows` added whose keys it lacks.

    Each call adds one batch, whole or not at all, so a repeated or restarted load adds nothing twice.
    """
    ws = Workspace(spark, folder)
    batches = ws.names()

    def table() -> DataFrame:
        read = spark.read.schema(rows.schema).option("basePath", ws.root)
        return read.parquet(*map(ws.path, batches))

    new = rows.join(table().select(*keys), list(keys), "left_anti").select(*rows.columns) if batches else rows
    if not batches or not new.isEmpty():
        batches.append(f"batch={len(batches):06d}")
        ws.write(new, batches[-1], partition_by)
    return table()


def update_table(
    spark: SparkSession, folder: str, delivery: str, first: Callable[[], DataFrame], update: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The table at `folder` after `update`; it starts as `first`.

    A new version replaces the old one when it is completely written. A delivery that has been
    applied already changes nothing.
    """
    ws = Workspace(spark, folder)
    versions = ws.names()
    if not any(v.endswith(f"-{delivery}") for v in versions):
        now = ws.read(versions[-1]) if versions else first()
        versions.append(f"version-{len(versions):06d}-{delivery}")
        ws.write(update(now), versions[-1])
    return ws.read(versions[-1])


def input_size(spark: SparkSession, paths: Sequence[str]) -> int:
    """Bytes of all files at `paths`."""
    conf = spark._jsc.hadoopConfiguration()
    places = [spark._jvm.org.apache.hadoop.fs.Path(p) for p in paths]
    return sum(p.getFileSystem(conf).getContentSummary(p).getLength() for p in places)


def input_signature(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short digest of the inputs' paths, sizes and modification times."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    h = hashlib.sha1()
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        st = fs.getFileStatus(path)
        q = st.getPath().toString()
        h.update(q.encode())
        if st.isDirectory():
            it = fs.listFiles(path, True)
            while it.hasNext():
                f = it.next()
                h.update(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}".encode())
        else:
            h.update(f":{st.getLen()}:{st.getModificationTime()}".encode())
    return h.hexdigest()[:16]
