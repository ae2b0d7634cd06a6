"""Streaming first-order scenario losses, repriced as rate shocks arrive."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from tenorline.functions.text import normalize_code
from tenorline.functions.vectors import vector_min
from tenorline.operators.joins import join_on
from tenorline.operators.selection import get_latest_per_key
from tenorline.operators.sizing import broadcast_if_small
from tenorline.plans.hedge import scenarios
from tenorline.plans.hedge.model import HedgeModel
from tenorline.plans.hedge.settings import (
    BANK,
    BOND,
    CURRENCY_COLUMN,
    LIABILITY,
    QUARTER_COLUMN,
)
from tenorline.runtime.concurrency import run_concurrently
from tenorline.runtime.scratch import Materializer, materialize
from tenorline.sources.current import VersionedTable
from tenorline.sources.loads import get_load_at
from tenorline.sources.schemas import LOAD_TS, to_ddl
from tenorline.streaming.runner import start_foreach_batch

LOSS_COLUMNS = {"liability_loss": LIABILITY, "bond_loss": BOND, "bank_loss": BANK}
# Consecutive scenarios share a partition, so a roughly ordered feed affects few partitions per micro-batch.
SCENARIOS_PER_PARTITION = 4_096

_COVERAGE_COLUMNS = {
    QUARTER_COLUMN: "date",
    LOAD_TS: "timestamp_ntz",
    "currency": "string",
}


class ScenarioLossStream:
    """Maintains losses per currency based on the latest shock load for one quarter.

    Two state tables track the data received for that load: its currencies, and one curve per currency and scenario.
    A micro-batch reprices only the affected scenario partitions, unless it starts a newer load or adds a currency,
    which then stops using the fallback currency's shocks. ``num_buckets`` must not change once the target has been
    written.
    """

    def __init__(self, spark: SparkSession, target: str, num_buckets: int = 256):
        self.spark = spark
        self.target = target
        bucket = expr(f"pmod(scenario div {SCENARIOS_PER_PARTITION}, {num_buckets})")
        curve_columns = _COVERAGE_COLUMNS | {
            "scenario": "bigint",
            "shocks": "array<double>",
        }
        loss_columns = {
            CURRENCY_COLUMN: "string",
            "scenario": "bigint",
        } | dict.fromkeys(LOSS_COLUMNS, "double")
        self._coverage = VersionedTable(
            spark,
            f"{target}/currencies",
            to_ddl(_COVERAGE_COLUMNS),
            col(QUARTER_COLUMN),
        )
        self._curves = VersionedTable(
            spark, f"{target}/curves", to_ddl(curve_columns), bucket
        )
        self._losses = VersionedTable(
            spark, f"{target}/losses", to_ddl(loss_columns), bucket
        )

    def start(
        self, rate_shocks: DataFrame, model: HedgeModel, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on ``rate_shocks``. ``model`` supplies the quarter and its exposures."""
        pools = materialize(model.pricer.pool(model.exposure_curves, []), "pools")
        shocks = rate_shocks.withColumnRenamed("effective_date", QUARTER_COLUMN).filter(
            col(QUARTER_COLUMN) == model.quarter_end
        )
        return start_foreach_batch(
            shocks, self.target, partial(self._apply, model, pools), interval
        )

    def read(self) -> DataFrame:
        return self._losses.read()

    def _apply(
        self,
        model: HedgeModel,
        pools: DataFrame,
        batch_df: DataFrame,
        batch_id: int,
        materializer: Materializer,
    ) -> None:
        settings = model.settings
        tenor_months = model.inputs.tenor_months
        batch_curves = scenarios.shock_curves(
            batch_df, tenor_months, settings.tenor_places, [QUARTER_COLUMN, LOAD_TS]
        )
        coverage, previous_summary, incoming_curves = run_concurrently(
            self.spark,
            lambda: self._note_currencies(batch_df, batch_id, materializer),
            lambda: _summarize_coverage(self._coverage.read(before=batch_id)),
            lambda: materializer(batch_curves, "curves"),
        )
        current_summary = _summarize_coverage(coverage)

        def merge_curves(curves: DataFrame) -> DataFrame:
            grouped = get_load_at(curves, current_summary.stamp).groupBy(
                *_COVERAGE_COLUMNS, "scenario"
            )
            return grouped.agg(vector_min("shocks", len(tenor_months)).alias("shocks"))

        covered_currencies = scenarios.get_covered_currencies(coverage)
        mapped_pools = scenarios.with_source_currency(
            pools, covered_currencies, settings.fallback_currency, "shock_currency"
        )
        updated_curves, pool_lookup = run_concurrently(
            self.spark,
            lambda: self._curves.merge(
                get_load_at(incoming_curves, current_summary.stamp),
                batch_id,
                merge_curves,
            ),
            lambda: broadcast_if_small(materializer(mapped_pools, "routes")),
        )
        curves = (
            updated_curves
            if current_summary == previous_summary
            else get_load_at(self._curves.read(), current_summary.stamp)
        )
        joined = join_on(
            curves,
            pool_lookup,
            {QUARTER_COLUMN: QUARTER_COLUMN, "shock_currency": "currency"},
        )
        loss_exprs = (
            model.pricer.class_loss(holding).alias(name)
            for name, holding in LOSS_COLUMNS.items()
        )
        self._losses.replace(
            joined.select(CURRENCY_COLUMN, "scenario", *loss_exprs),
            batch_id,
            complete=current_summary != previous_summary,
        )

    def _note_currencies(
        self, batch_df: DataFrame, batch_id: int, materializer: Materializer
    ) -> DataFrame:
        """Merge the micro-batch's currencies into the coverage table and return those of the latest load."""
        batch_currencies = (
            batch_df.select(*_COVERAGE_COLUMNS)
            .distinct()
            .withColumn("currency", normalize_code("currency"))
        )

        def get_latest_currencies(currencies: DataFrame) -> DataFrame:
            return get_latest_per_key(currencies, [QUARTER_COLUMN], LOAD_TS).distinct()

        return self._coverage.merge(
            materializer(batch_currencies, "currencies"),
            batch_id,
            get_latest_currencies,
            complete=True,
        )


def _summarize_coverage(coverage: DataFrame) -> Row:
    """Return the latest load timestamp and currency count. A change in either invalidates the stored losses."""
    return coverage.agg(
        F.max(LOAD_TS).alias("stamp"), count("*").alias("currencies")
    ).first()
