"""Versioned result tables with atomic replacement and restart-safe commits.

Each write goes to a fresh version folder under ``<root>/<table>/``; the table
only switches to it when a commit row is appended to ``<root>/_commits/<table>``.
Readers follow the newest commit, so they see the old table or the new one and
never a half-written mix. A job that stops part-way leaves an uncommitted folder
that nobody reads, and running it again commits a complete version.

Nothing is ever deleted: replacing a table, or some partitions of it, only
appends a commit. Old versions stay until an operator removes them.

Tables kept by partition may consist of many versions. Version folders are named
like partitions, so one scan reads the current ones however many there are.

The root is a shared folder: ``spark.engagekit.resultsDir`` if set, otherwise an
``engagekit`` folder in the cluster's ``spark.checkpoint.dir``, otherwise in the
SQL warehouse folder.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("run_key", T.StringType()),
        T.StructField("partition_col", T.StringType()),
        T.StructField("partitions", T.ArrayType(T.StringType())),
        # Those of the partitions that hold rows, and the table's columns as JSON.
        T.StructField("filled", T.ArrayType(T.StringType())),
        T.StructField("columns", T.StringType()),
        T.StructField("committed_at", T.StringType()),
    ]
)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for results, state and lineage cuts, read from the session."""
    explicit = spark.conf.get("spark.engagekit.resultsDir", None)
    if explicit:
        return explicit.rstrip("/")
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = current.rstrip("/").rsplit("/", 1)[0]
    if not base:
        # The warehouse is where the catalog keeps tables, shared storage on a cluster.
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/engagekit"


def files_below(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """Path, size and change time of every file in a folder or of one file; nothing if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = [], fs.listFiles(path, True) if fs.exists(path) else None
    while files is not None and files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return sorted(found)


# Bumped whenever the layout of stored tables or their run keys change, so a new
# release never reads state written by an incompatible one.
STORE_FORMAT = "v2"

VERSION = "version"

# Payload texts and ids take much less room than under Spark's default codec.
CODEC = "zstd"


def _new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Result tables of one source folder, replaced by appending commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_dataset(cls, spark: SparkSession, data_dir: str) -> "TableStore":
        """The tables made from one source folder; their run keys and manifests tell which of its files they cover."""
        clean = data_dir.rstrip("/")
        base = clean.rsplit("/", 1)[-1].replace(":", "-") or "data"
        tag = hashlib.sha1(clean.encode()).hexdigest()[:16]
        return cls(spark, f"{shared_root(spark)}/tables-{STORE_FORMAT}/{base}-{tag}")

    def _commit_dir(self, name: str) -> str:
        return f"{self.root}/_commits/{name}"

    def version_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/{VERSION}={version}"

    def commits(self, name: str) -> list:
        if not files_below(self.spark, self._commit_dir(name)):
            return []
        return self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._commit_dir(name)).collect()

    def commit(self, name, version, run_key=None, partition_col=None, partitions=None, filled=None, columns=None) -> None:
        """Make a written version current, for the named partitions or as the whole table."""
        now = datetime.now(timezone.utc).isoformat()
        row = (version, run_key, partition_col, partitions, filled, columns, now)
        (
            self.spark.createDataFrame([row], _COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .parquet(self._commit_dir(name))
        )

    def write(self, df: DataFrame, name: str, run_key: str | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``name`` and make it current."""
        version = _new_version()
        path = self.version_path(name, version)
        df.write.mode("errorifexists").option("compression", CODEC).parquet(path)
        self.commit(name, version, run_key)
        return self.spark.read.parquet(path)

    def latest_commit(self, name: str):
        whole = [c for c in self.commits(name) if c.partition_col is None]
        return max(whole, key=lambda c: c.version) if whole else None

    def has_run(self, name: str, run_key: str) -> bool:
        """Whether the current version of ``name`` was committed by run ``run_key``."""
        latest = self.latest_commit(name)
        return latest is not None and latest.run_key == run_key

    def current_path(self, name: str) -> str:
        """Folder of the current version of ``name``."""
        latest = self.latest_commit(name)
        if latest is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.version_path(name, latest.version)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current_path(name))

    def write_partitions(
        self,
        df: DataFrame,
        name: str,
        partition_col: str,
        run_key: str | None = None,
        also_by: tuple[str, ...] = (),
        partitions: list[str] | None = None,
    ) -> str | None:
        """Replace partitions of ``name``: those in ``partitions``, by default those that ``df`` holds rows for.

        ``also_by`` adds folder levels below ``partition_col`` so that readers
        filtering on those columns skip the other folders. Returns the folder of
        the new version, or nothing if ``df`` has no rows.
        """
        version = _new_version()
        path = self.version_path(name, version)
        df.write.mode("errorifexists").option("compression", CODEC).partitionBy(partition_col, *also_by).parquet(path)
        unescape = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
        folders = {file.removeprefix(path).split(f"{partition_col}=", 1)[1].split("/", 1)[0] for file, _, _ in files_below(self.spark, path) if file.endswith(".parquet")}
        filled = sorted(unescape(folder) for folder in folders)
        self.commit(name, version, run_key, partition_col, sorted({*filled, *(partitions or [])}), filled, df.schema.json())
        return path if filled else None

    def partition_versions(self, name: str) -> dict[str, str]:
        """Current version of every partition value of ``name``, also of those replaced by no rows."""
        current: dict[str, str] = {}
        for c in sorted(self.commits(name), key=lambda c: c.version):
            if c.partition_col is not None:
                current |= dict.fromkeys(c.partitions or [], c.version)
        return current

    def read_partitioned(self, name: str, partition_col: str, versions: dict[str, str] | None = None) -> DataFrame | None:
        """The current partitions of ``name`` in one scan; nothing if none was ever written.

        ``versions`` reads some partitions as they were, by the versions that
        ``partition_versions`` gave for them.
        """
        commits = self.commits(name)
        if not commits:
            return None
        filled = {(c.version, p) for c in commits for p in c.filled or []}
        if versions is None:
            versions = {}
            for c in sorted(commits, key=lambda c: c.version):
                versions |= dict.fromkeys(c.partitions or [], c.version)
        schema = T.StructType.fromJson(json.loads(max(commits, key=lambda c: c.version).columns))
        escape = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
        paths = [f"{self.version_path(name, v)}/{partition_col}={escape(p)}" for p, v in sorted(versions.items()) if (v, p) in filled]
        if not paths:
            return self.spark.createDataFrame([], schema)
        whole = T.StructType([*schema.fields, T.StructField(VERSION, T.StringType())])
        reader = self.spark.read.schema(whole).option("basePath", f"{self.root}/{name}")
        return reader.parquet(*paths).select(schema.names)
