"""Locate the raw tables and read them with their declared schemas."""

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tenorline.errors import InputError
from tenorline.functions.dates import stamp_literal
from tenorline.operators.quality import require_columns
from tenorline.operators.reshape import (
    align_tenors,
    tenor_columns,
    union_feeds,
    union_labelled,
)
from tenorline.runtime.concurrency import run_concurrently
from tenorline.runtime.folders import Folder
from tenorline.sources.loads import get_high_watermark
from tenorline.sources.schemas import LOAD_TS, SCHEMAS, enforce_schema, to_ddl

# A Parquet path, a catalog table name or an existing DataFrame.
Source = str | DataFrame


def read_source(
    spark: SparkSession, source: Source, predicate: Column | None = None
) -> DataFrame:
    """Read a source and lowercase its column names. A string is a path if it has a slash, otherwise a table name."""
    if isinstance(source, str):
        source = spark.read.parquet(source) if "/" in source else spark.table(source)
    lowercase_columns = [name.lower() for name in source.columns]
    df = (
        source
        if lowercase_columns == source.columns
        else source.toDF(*lowercase_columns)
    )
    return df if predicate is None else df.filter(predicate)


class Tables:
    """Registry of a run's raw input tables, keyed by name.

    ``dv01_positions`` also accepts a mapping of feed names to sources; the feeds are unioned even if their tenors or
    tenor column names differ. Each table's files are listed once, so all stages of a run read the same snapshot.
    Setting ``known_at`` excludes rows ingested after that time, which reproduces the inputs of a past run.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[str, Source | Mapping[str, Source]],
        known_at: datetime | None = None,
    ):
        self.spark = spark
        self.sources = dict(sources)
        self.known_at = known_at
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Tables":
        """Create a registry for tables stored at ``<data_dir>/<name>.parquet``."""
        return cls(spark, {name: f"{data_dir}/{name}.parquet" for name in SCHEMAS})

    def as_known_at(self, as_of_ts: datetime) -> "Tables":
        """Return a point-in-time view that excludes loads ingested after ``as_of_ts``."""
        return Tables(
            self.spark,
            self.sources | self._opened,
            min(as_of_ts, self.known_at or as_of_ts),
        )

    def reopened(self) -> "Tables":
        """Return a copy with refreshed file listings to pick up new loads."""
        for source in self.sources.values():
            if isinstance(source, str) and "/" not in source:
                self.spark.catalog.refreshTable(source)
        return Tables(self.spark, self.sources, self.known_at)

    def read(self, name: str, optional: Collection[str] = ()) -> DataFrame:
        """Read all loads of a table. Fails if a declared column is incompatible, or missing and not ``optional``."""
        return self._known(
            enforce_schema(self._open(name), self._columns(name), name, optional)
        )

    def validate(self, *names: str) -> None:
        """Validate the schemas of the given tables up front to fail fast."""
        run_concurrently(
            self.spark, *(lambda name=name: self.read(name) for name in names)
        )

    def newest_stamp(self, *names: str) -> datetime | None:
        """Return the latest load timestamp across the given tables."""
        readers = (
            partial(self.read, name, optional=SCHEMAS[name].keys() - {LOAD_TS})
            for name in names
        )
        return get_high_watermark(
            union_feeds(
                df.select(LOAD_TS) for df in run_concurrently(self.spark, *readers)
            )
        )

    def stream(self, name: str, options: Mapping[str, str] | None = None) -> DataFrame:
        """Stream a table's existing and new files using its declared schema. Existing files are validated first.

        ``options`` are passed to Spark's file source, e.g. ``maxBytesPerTrigger`` to limit the micro-batch size.
        """
        source = self._source(name)
        if not isinstance(source, str) or "/" not in source:
            raise InputError(f"Table {name} must be given as one path to be streamed")
        self.validate(name)
        # The streaming file source needs a directory or glob, so use a glob that matches only the single file.
        path_glob = (
            f"{source[:-1]}[{source[-1]}]"
            if Folder(self.spark, source).is_file()
            else source
        )
        reader = self.spark.readStream.schema(to_ddl(self._columns(name))).options(
            **(options or {})
        )
        return self._known(reader.parquet(path_glob))

    def _source(self, name: str) -> Source | Mapping[str, Source]:
        if name not in self.sources:
            raise InputError(f"No location is given for table {name}")
        return self.sources[name]

    def _open(self, name: str) -> DataFrame:
        if name not in self._opened:
            source = self._source(name)
            if isinstance(source, Mapping):
                feeds = {
                    feed: read_source(self.spark, feed_source).drop("feed")
                    for feed, feed_source in source.items()
                }
                for feed, df in feeds.items():
                    require_columns(
                        df,
                        [column for column in SCHEMAS[name] if column != "feed"],
                        f"{name} ({feed})",
                    )
                source = union_labelled(
                    dict(zip(feeds, align_tenors(feeds.values()))), "feed"
                )
            self._opened.setdefault(name, read_source(self.spark, source))
        return self._opened[name]

    def _columns(self, name: str) -> dict[str, str]:
        tenors = (
            tenor_columns(self._open(name).columns) if name == "dv01_positions" else ()
        )
        return SCHEMAS[name] | dict.fromkeys(tenors, "double")

    def _known(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.known_at is None
            else df.filter(col(LOAD_TS) <= stamp_literal(self.known_at))
        )
