"""Output tables. Like the inputs, they are append-only Parquet tables written one complete load at a time.

Spark writes each load to a hidden staging directory, which is then renamed to ``load=<id>``. On a file system with
atomic renames, readers never see a partial load, and a restarted job can detect the loads it has already committed.
Data is never overwritten or deleted.
"""

import json
import logging
import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tenorline.errors import InputError
from tenorline.functions.dates import parse_date, quarter_end_before, stamp_literal
from tenorline.operators.reshape import literal_table
from tenorline.runtime.folders import Folder
from tenorline.sources.loads import get_high_watermark, filter_after_watermark
from tenorline.sources.schemas import LOAD_TS

log = logging.getLogger(__name__)

LOAD, DAY = "load", "day"
_TIMESTAMP_ID_PATTERN = re.compile(r"\d{8}T\d{12}")
_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S%f"
_RANGE_ID_PATTERN = re.compile(
    rf"from_({_TIMESTAMP_ID_PATTERN.pattern})_to_({_TIMESTAMP_ID_PATTERN.pattern})"
)


def current_load_timestamp() -> datetime:
    """Return the current UTC time as a timezone-naive load timestamp."""
    return datetime.now(UTC).replace(tzinfo=None)


def format_load_id(load_ts: datetime) -> str:
    """Format a timestamp as a load ID that sorts chronologically."""
    return load_ts.strftime(_TIMESTAMP_FORMAT)


def format_range_load_id(min_ts: datetime, max_ts: datetime) -> str:
    """Encode a load's timestamp range in its ID, so the range can be read from a directory listing."""
    return f"from_{format_load_id(min_ts)}_to_{format_load_id(max_ts)}"


class LoadTable:
    """An append-only Parquet table partitioned by load ID.

    If ``schema`` is provided, the table can be read before its first load. If ``name`` is provided, each ``append``
    also registers the stored loads in the catalog under that name.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        name: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.name = name

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path_or_name: str,
        schema: StructType | str | None = None,
    ) -> "LoadTable":
        """Open a table by path or catalog name. A value containing a slash is treated as a path."""
        if "/" in path_or_name:
            return cls(spark, path_or_name, schema)
        if not spark.catalog.tableExists(path_or_name):
            raise InputError(
                f"The catalog has no table {path_or_name}; a path needs a slash"
            )
        [metadata_json] = spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": path_or_name}
        ).first()
        return cls(spark, json.loads(metadata_json)["location"], schema, path_or_name)

    def load_ids(self) -> list[str]:
        """Return the committed load IDs in ascending order."""
        return self.folder.names(f"{LOAD}=")

    def load_path(self, load_id: str) -> str:
        return f"{self.folder.path}/{LOAD}={load_id}"

    def has(self, load_id: str) -> bool:
        return Folder(self.spark, self.load_path(load_id)).exists()

    def append(
        self, df: DataFrame, load_id: str, partition_by: Collection[str] = ()
    ) -> None:
        """Append ``df`` as a single load, skipping the write if ``load_id`` already exists."""
        if not self.has(load_id):
            self._write_hidden(df, partition_by).move_to(
                Folder(self.spark, self.load_path(load_id))
            )
        if self.name:
            self.register(self.name)

    def append_each(
        self, df: DataFrame, id_column: str, load_ids: Collection[str]
    ) -> None:
        """Write multiple loads in one pass, partitioned by ``id_column``, and commit them in ID order.

        Rows are rebalanced by load, so each load's file count depends on its size rather than the number of tasks.
        """
        staging_dir = self._write_hidden(
            df.withColumnRenamed(id_column, LOAD).hint("rebalance", LOAD), [LOAD]
        )
        staged_ids = set(staging_dir.names(f"{LOAD}="))
        for load_id in sorted(set(load_ids) - set(self.load_ids())):
            if load_id in staged_ids:
                (staging_dir / f"{LOAD}={load_id}").move_to(
                    Folder(self.spark, self.load_path(load_id))
                )
            else:
                self.append(df.drop(id_column).limit(0), load_id)

    def read(self, load_ids: Collection[str] | None = None) -> DataFrame:
        """Read all committed loads, optionally restricted to ``load_ids``."""
        selected_ids = [
            load_id
            for load_id in self.load_ids()
            if load_ids is None or load_id in load_ids
        ]
        return self.read_paths([self.load_path(load_id) for load_id in selected_ids])

    def read_after(
        self, watermark: datetime | None, before: datetime | None = None
    ) -> DataFrame:
        """Read rows loaded between ``watermark`` and ``before``. Older loads are pruned by ID where possible."""
        watermark_id = format_load_id(watermark) if watermark else ""
        candidate_ids = {
            name
            for name in self.load_ids()
            if not (match := _TIMESTAMP_ID_PATTERN.match(name))
            or match[0] > watermark_id
        }
        return filter_after_watermark(self.read(candidate_ids), watermark, before)

    def stream(self, options: Mapping[str, str] | None = None) -> DataFrame:
        """Stream existing and new loads using the declared schema. ``options`` are passed to Spark's file source."""
        return (
            self.spark.readStream.schema(self.schema)
            .options(**(options or {}))
            .parquet(self.load_path("*"))
        )

    def read_paths(self, paths: Collection[str]) -> DataFrame:
        """Read the given partition directories of this table."""
        if not paths:
            if self.schema is None:
                raise InputError(f"Table {self.folder.path} has no loads")
            return literal_table(self.spark, [], self.schema)
        reader = self.spark.read.option("basePath", self.folder.path)
        if self.schema is None:
            return reader.parquet(*paths).drop(LOAD)
        return (
            reader.schema(self.schema)
            .parquet(*paths)
            .selectExpr(*(f"`{name}`" for name in self.schema.names))
        )

    def high_watermark(self, column: str) -> datetime | None:
        """Return the latest stored timestamp, or None before the first load. Scans only loads without a range ID."""
        ranges = self._stamp_ranges()
        timestamps = [bounds[1] for bounds in ranges.values() if bounds]
        if ids_without_range := {
            load_id for load_id, bounds in ranges.items() if not bounds
        }:
            timestamps.append(get_high_watermark(self.read(ids_without_range), column))
        return max(filter(None, timestamps), default=None)

    def holds(self, column: str, timestamp: datetime) -> bool:
        """Return whether ``column`` contains ``timestamp``, skipping loads whose range ID excludes it."""
        ranges = self._stamp_ranges().items()
        candidate_ids = {
            load_id
            for load_id, bounds in ranges
            if not bounds or bounds[0] <= timestamp <= bounds[1]
        }
        return (
            bool(candidate_ids)
            and not self.read(candidate_ids)
            .filter(col(column) == stamp_literal(timestamp))
            .isEmpty()
        )

    def register(self, name: str) -> None:
        """Register the stored loads as the external catalog table ``name``. Call again to pick up new loads."""
        if not self.spark.catalog.tableExists(name):
            self.spark.catalog.createTable(
                name, path=self.folder.path, source="parquet"
            )
        self.spark.catalog.recoverPartitions(name)

    def _stamp_ranges(self) -> dict[str, list[datetime] | None]:
        matches = {
            load_id: _RANGE_ID_PATTERN.fullmatch(load_id) for load_id in self.load_ids()
        }
        return {
            load_id: match
            and [
                datetime.strptime(bound, _TIMESTAMP_FORMAT) for bound in match.groups()
            ]
            for load_id, match in matches.items()
        }

    def _write_hidden(self, df: DataFrame, partition_by: Collection[str]) -> Folder:
        staging_dir = self.folder / f"_writing-{uuid4().hex}"
        df.write.parquet(staging_dir.path, partitionBy=list(partition_by))
        return staging_dir


class DailyLoads(LoadTable):
    """A table partitioned by day and then by load, so reading one day lists only that day's directories."""

    def append_days(self, df: DataFrame, day_column: str, load_id: str) -> list[str]:
        """Append a load to each day partition in ``df`` that does not have it yet. Return all days in ``df``."""
        staging_dir = self._write_hidden(df.withColumn(DAY, col(day_column)), [DAY])
        days = staging_dir.names(f"{DAY}=")
        for day in days:
            if not (target := self._day(day) / f"{LOAD}={load_id}").exists():
                (staging_dir / f"{DAY}={day}").move_to(target)
        return days

    def read_days(
        self, days: Collection[str], load_filter: Callable[[str], bool]
    ) -> DataFrame:
        """Read the given day partitions, including only loads whose ID satisfies ``load_filter``."""
        loads = [
            (folder.path, load_id)
            for folder in map(self._day, days)
            for load_id in folder.names(f"{LOAD}=")
        ]
        return self.read_paths(
            [
                f"{path}/{LOAD}={load_id}"
                for path, load_id in loads
                if load_filter(load_id)
            ]
        )

    def _day(self, day: str) -> Folder:
        return self.folder / f"{DAY}={day}"


@dataclass(frozen=True)
class Outputs:
    """Storage locations and catalog names for a job's output tables.

    Each table is stored at ``<root>/<table>`` and, if ``database`` is set, registered as ``<database>.<table>``.
    ``locations`` and ``names`` override the path and catalog name of individual tables.
    """

    root: str
    database: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, output: "str | Outputs", database: str | None = None) -> "Outputs":
        """Build an ``Outputs`` from a root path or an existing instance, optionally overriding its database."""
        outputs = cls(output) if isinstance(output, str) else output
        return replace(outputs, database=database or outputs.database)

    def location(self, table: str) -> str:
        return self.locations.get(table, f"{self.root}/{table}")

    def name(self, table: str) -> str | None:
        return self.names.get(table, self.database and f"{self.database}.{table}")

    def table(
        self, spark: SparkSession, table: str, schema: StructType | str | None = None
    ) -> LoadTable:
        return LoadTable(spark, self.location(table), schema, self.name(table))


@dataclass(frozen=True)
class Audit:
    """Run metadata added to every output row as audit columns."""

    ingestion_ts: datetime
    reporting_date: date
    run_date: date
    forecast_date: date | None = None

    @classmethod
    def for_run(
        cls,
        run_date: date | str,
        forecast_date: date | None = None,
        load_ts: datetime | None = None,
    ) -> "Audit":
        """Build audit values for a run reporting on the quarter before ``run_date``. ``load_ts`` defaults to now."""
        parsed_date = parse_date(run_date, "run date")
        return cls(
            load_ts or current_load_timestamp(),
            quarter_end_before(parsed_date),
            parsed_date,
            forecast_date,
        )

    def columns(self) -> dict[str, Column]:
        dates = {
            "forecast_date": self.forecast_date,
            "reporting_date": self.reporting_date,
            "run_date": self.run_date,
        }
        date_columns = {
            name: lit(day) for name, day in dates.items() if day is not None
        }
        return date_columns | {LOAD_TS: stamp_literal(self.ingestion_ts)}


class StageStore:
    """Persists a run's stage tables with a shared load timestamp. ``output`` is a root path or ``Outputs``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | Outputs,
        audit: Audit,
        database: str | None = None,
    ):
        self.spark = spark
        self.outputs = Outputs.of(output, database)
        self.audit = audit

    def keep(self, stage: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Persist and return this run's ``stage`` output. ``build`` is skipped if an earlier attempt committed it."""
        table = self.outputs.table(self.spark, stage)
        load_id = format_load_id(self.audit.ingestion_ts)
        if not table.has(load_id):
            stage_df = build().withColumns(self.audit.columns())
            table = self.outputs.table(self.spark, stage, stage_df.schema)
            table.append(stage_df, load_id)
            log.info("Stored %s under the stamp %s", stage, self.audit.ingestion_ts)
        elif table.name:
            table.register(table.name)
        return table.read([load_id])
