"""Streaming capital forecast, updated whenever a day's curves arrive or are corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.streaming import StreamingQuery

from tenorline.operators.reshape import literal_table
from tenorline.operators.selection import get_latest_per_key
from tenorline.plans.capital.backfill import stamps_by_day
from tenorline.plans.capital.model import CapitalModel
from tenorline.plans.capital.settings import SERIES_KEY
from tenorline.runtime.concurrency import run_concurrently
from tenorline.runtime.scratch import Materializer
from tenorline.sources.current import VersionedTable
from tenorline.sources.schemas import LOAD_TS, SCHEMAS, to_ddl
from tenorline.streaming.runner import start_foreach_batch

FORECAST_COLUMNS = {
    "forecast_date": "date",
    **dict.fromkeys(SERIES_KEY, "string"),
    "ir_ec_down": "double",
    "curve_load_ts": "timestamp_ntz",
}


class CapitalStream:
    """Maintains one forecast per day after the quarter end.

    A curve load can span several micro-batches, so the rows received so far for each day's latest load are persisted.
    Each micro-batch reprices only the days it contains, using grids and weights that are computed once.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target
        self._curves = VersionedTable(
            spark,
            f"{target}/curves",
            to_ddl(SCHEMAS["par_curves"]),
            col("reporting_date"),
        )
        self._forecast = VersionedTable(
            spark, f"{target}/forecast", to_ddl(FORECAST_COLUMNS), col("forecast_date")
        )

    def start(
        self, par_curves: DataFrame, model: CapitalModel, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on ``par_curves``. ``model`` supplies the quarter-end curves and all other inputs."""

        def merge_curves(
            batch_df: DataFrame, batch_id: int, materialize: Materializer
        ) -> tuple[dict, DataFrame]:
            curves = self._curves.merge(
                batch_df,
                batch_id,
                lambda df: get_latest_per_key(df, ["reporting_date"], LOAD_TS),
            )
            return stamps_by_day(curves), materialize(model.moves_to(curves), "moves")

        def reprice_batch(
            batch_df: DataFrame, batch_id: int, materialize: Materializer
        ) -> None:
            (load_ts_by_day, moves), _ = run_concurrently(
                self.spark,
                lambda: merge_curves(batch_df, batch_id, materialize),
                lambda: model.book,
            )
            if load_ts_by_day:
                loads = literal_table(
                    self.spark,
                    load_ts_by_day.items(),
                    "forecast_date date, curve_load_ts timestamp_ntz",
                )
                forecast = model.capital_on(moves, sorted(load_ts_by_day)).join(
                    broadcast(loads), "forecast_date"
                )
                self._forecast.replace(forecast.select(*FORECAST_COLUMNS), batch_id)

        forecast_curves = par_curves.filter(
            col("reporting_date") > model.inputs.quarter_end
        ).select(*SCHEMAS["par_curves"])
        return start_foreach_batch(
            forecast_curves, self.target, reprice_batch, interval
        )

    def read(self) -> DataFrame:
        return self._forecast.read()
