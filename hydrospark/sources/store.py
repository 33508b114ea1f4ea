"""Written tables: plain Parquet outputs and versioned readings tables with upserts."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back with the same schema.

    Reading back cuts the lineage, so later stages restart from the files
    rather than recomputing the whole plan after a lost executor.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# Rows up to which a table that others are joined with is small enough to be broadcast.
BROADCAST_ROWS = 500_000


def lookup(table: DataFrame, rows: int) -> DataFrame:
    """``table``, of about so many rows, ready to be joined with a far larger one.

    A small table is left to be broadcast. Of a large one each partition hashes
    its own part, so that the far larger table is not sorted for the join.
    """
    return table.hint("shuffle_hash") if rows > BROADCAST_ROWS else table


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


class ReadingsTable:
    """A table of current readings, upserted one batch of exports at a time.

    Layout: ``<root>/data/version=<v>/bucket=<b>/`` holds rows of the sites
    hashed to bucket ``b`` as of version ``v``; ``<root>/manifest/version=<v>/``
    maps every bucket to the version holding its rows. A version becomes
    current only when its manifest's job has committed, so a stopped upsert
    leaves the previous version intact, and every attempt writes to a new
    version folder, never over existing files.

    An upsert rewrites only the buckets of the sites it touches: the stored
    rows of those buckets, minus rows of the exports being merged again, are
    unioned with the new rows and passed to ``merge``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        buckets: int = 64,
        replace_key: Sequence[str] = ("export_id",),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.buckets = buckets
        self.replace_key = list(replace_key)
        self.partition_by = list(partition_by)

    def _versions(self) -> list[int]:
        done = []
        for name in list_dirs(self.spark, f"{self.root}/manifest"):
            if name.startswith("version=") and path_exists(self.spark, f"{self.root}/manifest/{name}/_SUCCESS"):
                done.append(int(name.split("=", 1)[1]))
        return sorted(done)

    def _next_version(self) -> int:
        used = [int(n.split("=", 1)[1]) for n in list_dirs(self.spark, f"{self.root}/data") if n.startswith("version=")]
        used += [int(n.split("=", 1)[1]) for n in list_dirs(self.spark, f"{self.root}/manifest") if n.startswith("version=")]
        return max(used, default=0) + 1

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("site"), F.lit(self.buckets)).cast("int")

    def manifest(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.root}/manifest/version={versions[-1]}")

    def read(self) -> DataFrame:
        """The current rows (empty before the first upsert)."""
        manifest = self.manifest()
        if manifest is None:
            return self.spark.createDataFrame([], self.schema)
        placed = T.StructType([*self.schema.fields, T.StructField("version", T.IntegerType()), T.StructField("bucket", T.IntegerType())])
        data = self.spark.read.schema(placed).option("basePath", f"{self.root}/data").parquet(f"{self.root}/data")
        current = data.join(F.broadcast(manifest), ["version", "bucket"], "left_semi")
        return current.select(*self.schema.fieldNames())

    def upsert(self, new_rows: DataFrame, merge=None) -> DataFrame:
        """Merge ``new_rows`` into the table; returns the new current rows.

        Stored rows sharing a ``replace_key`` value with the new rows are
        replaced by them; ``merge`` (identity when omitted) then resolves the
        touched buckets' rows into current rows.
        """
        version = self._next_version()
        # Stored first: the rows are read several times below, and there may be none of them.
        new_rows = write_table(new_rows.select(*self.schema.fieldNames()), f"{self.root}/incoming/{new_run_id()}").withColumn("bucket", self._bucket())
        touched = new_rows.select("bucket").distinct()
        stored = self.read().withColumn("bucket", self._bucket())
        replaced = new_rows.select(*self.replace_key).distinct()
        kept = stored.join(touched, "bucket", "left_semi").join(replaced, self.replace_key, "left_anti")
        combined = kept.unionByName(new_rows).drop("bucket")
        merged = (combined if merge is None else merge(combined)).withColumn("bucket", self._bucket())
        (
            merged.select(*self.schema.fieldNames(), "bucket")
            .write.mode("errorifexists")
            .partitionBy(*self.partition_by, "bucket")
            .parquet(f"{self.root}/data/version={version}")
        )
        previous = self.manifest()
        fresh = touched.withColumn("version", F.lit(version))
        if previous is not None:
            fresh = previous.join(fresh.select("bucket"), "bucket", "left_anti").unionByName(fresh.select("version", "bucket"))
        fresh.select(F.col("version").cast("int"), F.col("bucket").cast("int")).coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/manifest/version={version}"
        )
        return self.read()


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


class CommitLog:
    """Durable record of committed units of work, such as batches of exports.

    A unit commits by writing its record rows to
    ``<root>/unit=<id>/attempt=<random>/`` after all of its outputs; the
    write job's ``_SUCCESS`` marker is the commit. A unit stopped before its
    record leaves no trace in :meth:`read`, and every attempt writes new
    folders, so nothing is lost, repeated or overwritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed_paths(self) -> dict[int, str]:
        done: dict[int, str] = {}
        for unit in list_dirs(self.spark, self.root):
            if not unit.startswith("unit="):
                continue
            for attempt in list_dirs(self.spark, f"{self.root}/{unit}"):
                path = f"{self.root}/{unit}/{attempt}"
                if attempt.startswith("attempt=") and path_exists(self.spark, f"{path}/_SUCCESS"):
                    done.setdefault(int(unit.split("=", 1)[1]), path)
        return done

    def committed(self) -> list[int]:
        return sorted(self._committed_paths())

    def next_id(self) -> int:
        return max(self.committed(), default=0) + 1

    def is_committed(self, unit_id: int) -> bool:
        return unit_id in self._committed_paths()

    def record(self, unit_id: int, rows: DataFrame) -> None:
        """Commit ``unit_id`` with its record rows (for example the export ids it processed)."""
        rows.write.mode("errorifexists").parquet(f"{self.root}/unit={unit_id}/attempt={new_run_id()}")

    def read(self, schema: T.StructType) -> DataFrame:
        """Record rows of every committed unit, with its ``unit`` id; empty before the first commit."""
        paths = self._committed_paths()
        out_schema = T.StructType(schema.fields + [T.StructField("unit", T.IntegerType())])
        if not paths:
            return self.spark.createDataFrame([], out_schema)
        data = self.spark.read.option("basePath", self.root).parquet(*[paths[u] for u in sorted(paths)])
        return data.select(*[F.col(f.name).cast(f.dataType) for f in out_schema.fields])

    def last(self) -> int | None:
        units = self.committed()
        return units[-1] if units else None
