"""What has changed in the files of a source since a stored table was made from it."""

from __future__ import annotations

import hashlib
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.sources.schemas import SOURCE_SCHEMAS
from engagekit.sources.store import TableStore, files_below
from engagekit.sources.tables import catalog_dir, read_source, source_path

_MANIFEST = "path string, stamp string, days array<string>"


def source_files(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Size and change time of every data file of a source, by path."""
    in_catalog = data_dir.startswith(catalog_dir(""))
    roots = read_source(spark, data_dir, name).inputFiles() if in_catalog else [source_path(data_dir, name)]
    files = (file for root in roots for file in files_below(spark, root))
    return {path: f"{size}-{changed}" for path, size, changed in files if not path.rsplit("/", 1)[-1].startswith(("_", "."))}


def source_mark(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> str:
    """A digest that changes with any file of the named sources."""
    return hashlib.sha1(repr([sorted(source_files(spark, data_dir, name).items()) for name in names]).encode()).hexdigest()[:16]


def days_in_files(spark: SparkSession, name: str, files: list[str]) -> dict[str, list[str]]:
    """The ingestion days that each of some files of a source holds rows of, read from its ``ds`` column alone."""
    if not files:
        return {}
    reader = spark.read.schema(SOURCE_SCHEMAS[name])
    folders = {file.split("/ds=", 1)[0] for file in files if "/ds=" in file}
    if len(folders) == 1:
        reader = reader.option("basePath", folders.pop())
    plain = lambda path: unquote(urlparse(path).path)
    rows = reader.parquet(*files).groupBy(F.col("_metadata.file_path").alias("path")).agg(F.sort_array(F.collect_set(F.col("ds").cast("string"))).alias("days"))
    found = {plain(row.path): row.days for row in rows.collect()}
    return {file: found.get(urlparse(file).path, []) for file in files}


class DayChanges:
    """The days of a source that a stored table has yet to load.

    The table keeps a manifest of the files it was made from, with the days in
    each. A file that came, changed or went makes its days ``pending``, those it
    held before and those it holds now. They stay so until ``loaded`` names them,
    also over a stop.
    """

    def __init__(self, store: TableStore, table: str, data_dir: str, source: str):
        self.store, self.name = store, f"{table}_files"
        spark = store.spark
        known, waiting = {}, set()
        if store.commits(self.name):
            for row in store.read(self.name).collect():
                if row.path is None:
                    waiting.update(row.days)
                else:
                    known[row.path] = row.stamp, row.days
        files = source_files(spark, data_dir, source)
        new = sorted(path for path, stamp in files.items() if known.get(path, ("",))[0] != stamp)
        gone = [path for path, (stamp, _) in known.items() if files.get(path) != stamp]
        self.files = {path: (files[path], days) for path, (_, days) in known.items() if path not in gone}
        self.files |= {path: (files[path], days) for path, days in days_in_files(spark, source, new).items()}
        changed = {day for path in gone for day in known[path][1]} | {day for path in new for day in self.files[path][1]}
        self.pending = sorted(waiting | changed)
        if new or gone:
            self._record()

    def _record(self) -> None:
        rows = [(path, stamp, days) for path, (stamp, days) in self.files.items()]
        self.store.write(self.store.spark.createDataFrame([*rows, (None, None, self.pending)], _MANIFEST).coalesce(1), self.name)

    def repeat(self, days: set[str]) -> None:
        """Make days pending that the table covers already."""
        self.pending = sorted(days.union(self.pending))
        self._record()

    def steps(self, days: int | None = None) -> list[list[str]]:
        """The pending days in ascending order, at most ``days`` at a time."""
        size = days or max(1, len(self.pending))
        return [self.pending[i : i + size] for i in range(0, len(self.pending), size)]

    def loaded(self, days: list[str]) -> None:
        """Record that the table covers these days as the source has them now."""
        self.pending = [day for day in self.pending if day not in set(days)]
        self._record()


def on_days(rows: DataFrame, days) -> DataFrame:
    """``rows`` whose ``ds`` is one of ``days``, as a filter that reaches the scan."""
    return rows.where(F.col("ds").isin([F.lit(day).cast("date") for day in sorted(days)])) if days else rows.where(F.lit(False))
