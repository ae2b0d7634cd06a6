"""Input tables for a hedge run."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub

from tenorline.operators.reshape import tenor_columns
from tenorline.plans.hedge.settings import QUARTER_COLUMN
from tenorline.runtime.concurrency import LazyEvaluationBase, locked_cached_property
from tenorline.sources.loads import get_latest_load, get_latest_load_per_key
from tenorline.sources.tables import Tables


class HedgeInputs(LazyEvaluationBase):
    """The latest load of each input for the given quarter ends. Tables are read lazily, on first access."""

    NAMES = (
        "positions",
        "mapping",
        "hierarchy",
        "fx_rates",
        "shocks",
        "average_shocks",
        "gamma",
    )
    TABLES = (
        "dv01_positions",
        "portfolio_mapping",
        "portfolio_hierarchy",
        "fx_rates",
        "rate_shocks",
        "average_shocks",
        "segment_gamma",
    )

    def __init__(
        self,
        tables: Tables,
        quarter_ends: Sequence[date],
        gamma_by_currency: bool = True,
    ):
        self.spark = tables.spark
        self.tables = tables
        self.quarter_ends = list(quarter_ends)
        self._optional_in_gamma = () if gamma_by_currency else ("currency_code",)

    def validate(self) -> None:
        """Validate each table's schema without reading any rows."""
        self.tables.validate(*(name for name in self.TABLES if name != "segment_gamma"))
        self.tables.read("segment_gamma", self._optional_in_gamma)

    @locked_cached_property
    def tenor_months(self) -> list[int]:
        """Position tenors in months. These define the tenor grid for every curve in the model."""
        return list(tenor_columns(self.tables.read("dv01_positions").columns).values())

    @locked_cached_property
    def positions(self) -> DataFrame:
        """Latest positions per feed and quarter. Feeds load independently and are dated the day after quarter end."""
        extract_dates = [
            quarter_end + timedelta(days=1) for quarter_end in self.quarter_ends
        ]
        extracts = self.tables.read("dv01_positions").filter(
            col("inception_date").isin(extract_dates)
        )
        latest_extracts = get_latest_load_per_key(extracts, ["feed", "inception_date"])
        return latest_extracts.withColumn(QUARTER_COLUMN, date_sub("inception_date", 1))

    @locked_cached_property
    def mapping(self) -> DataFrame:
        return get_latest_load(self.tables.read("portfolio_mapping"))

    @locked_cached_property
    def hierarchy(self) -> DataFrame:
        return get_latest_load(self.tables.read("portfolio_hierarchy"))

    @locked_cached_property
    def fx_rates(self) -> DataFrame:
        return self._at_quarter_ends(self.tables.read("fx_rates"), "rate_date")

    @locked_cached_property
    def shocks(self) -> DataFrame:
        return self._at_quarter_ends(self.tables.read("rate_shocks"), "effective_date")

    @locked_cached_property
    def average_shocks(self) -> DataFrame:
        return self._at_quarter_ends(
            self.tables.read("average_shocks"), "reporting_date"
        )

    @locked_cached_property
    def gamma(self) -> DataFrame:
        return self._at_quarter_ends(
            self.tables.read("segment_gamma", self._optional_in_gamma), "reporting_date"
        )

    def _at_quarter_ends(self, df: DataFrame, date_column: str) -> DataFrame:
        quarter_end_rows = df.filter(col(date_column).isin(self.quarter_ends))
        return get_latest_load_per_key(
            quarter_end_rows, [date_column]
        ).withColumnRenamed(date_column, QUARTER_COLUMN)
