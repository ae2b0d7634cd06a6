"""Input datasets for the capital forecast."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tenorline.operators.quality import require_non_empty
from tenorline.plans.capital.settings import DELIVERIES
from tenorline.runtime.concurrency import LazyEvaluationBase, locked_cached_property
from tenorline.sources.loads import (
    get_latest_load,
    get_latest_period_per_part,
    latest_period,
)
from tenorline.sources.tables import Tables


class CapitalInputs(LazyEvaluationBase):
    """The latest load of each input. Tables are read lazily, when a stage first needs them.

    Sensitivities and asset mixes are read for ``book_date``, defaulting to the latest delivery.
    """

    # All inputs except the forecast date's curves.
    STANDING = (
        "opening_curves",
        "asset_mixes",
        "hierarchy",
        "sensitivities",
        "capital_shocks",
    )
    NAMES = ("current_curves", *STANDING)
    TABLES = (
        "par_curves",
        "reference_portfolio",
        "portfolio_hierarchy",
        "sensitivities",
        "capital_shocks",
    )

    def __init__(
        self,
        tables: Tables,
        quarter_end: date,
        forecast_date: date | None = None,
        book_date: date | None = None,
    ):
        self.spark = tables.spark
        self.tables = tables
        self.quarter_end = quarter_end
        self._requested_date = forecast_date
        self._book_date = book_date

    def validate(self, input_names: tuple[str, ...] = NAMES) -> None:
        """Raise an error if a table is missing a column or any of the named inputs is empty."""
        self.tables.validate(*self.TABLES)
        require_non_empty(dict(zip(input_names, self.gather(*input_names))))

    @locked_cached_property
    def forecast_date(self) -> date | None:
        """The requested forecast date, defaulting to the latest date with curve data."""
        return (
            self._requested_date
            or self.tables.read("par_curves").agg(F.max("reporting_date")).first()[0]
        )

    @locked_cached_property
    def current_curves(self) -> DataFrame:
        return latest_period(
            self.tables.read("par_curves"), "reporting_date", self._requested_date
        )

    @locked_cached_property
    def opening_curves(self) -> DataFrame:
        """The curves at quarter end, when the sensitivities were measured."""
        return latest_period(
            self.tables.read("par_curves"), "reporting_date", self.quarter_end
        )

    @locked_cached_property
    def asset_mixes(self) -> DataFrame:
        """The rating weights for each liability segment."""
        return latest_period(
            self.tables.read("reference_portfolio"), "reporting_date", self._book_date
        )

    @locked_cached_property
    def hierarchy(self) -> DataFrame:
        return get_latest_load(self.tables.read("portfolio_hierarchy"))

    @locked_cached_property
    def sensitivities(self) -> DataFrame:
        """Sensitivities from both deliveries, each filtered to its own latest reporting date and load."""
        delivery_filters = {
            delivery_id: col("source_file").contains(file_marker)
            for delivery_id, file_marker in DELIVERIES.items()
        }
        return get_latest_period_per_part(
            self.tables.read("sensitivities"),
            delivery_filters,
            "reporting_date",
            "delivery",
            self._book_date,
        )

    @locked_cached_property
    def capital_shocks(self) -> DataFrame:
        return get_latest_load(self.tables.read("capital_shocks"))
