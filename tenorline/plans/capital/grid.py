"""Build a seven-point sensitivity grid per model input and tenor from the delivered scenario amounts.

Amounts do not depend on a portfolio's currency or product, and the model input determines the accounting labels. Grids
are therefore computed per country, portfolio and model input, and ``add_group_columns`` adds the remaining columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    bool_or,
    broadcast,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tenorline.functions.conditions import classify, isin_tuples, translate
from tenorline.functions.text import extract_int
from tenorline.functions.vectors import pivot_to_vector
from tenorline.operators.joins import join_normalized
from tenorline.operators.ordered import DecumulationMethod, Transform, decumulate
from tenorline.operators.reshape import literal_table
from tenorline.plans.capital.settings import (
    BUCKET_TENORS,
    BUCKETED_SHIFTS,
    COMPONENT_COLUMNS,
    MODEL_INPUT_KEY,
    FORECAST_TYPE,
    GRID,
    GROUP_KEY,
    MODEL_INPUTS,
    PORTFOLIO_KEY,
    SCENARIO_NAMES,
    SERIES_KEY,
    TAX_INDICATOR,
    WING_SHIFTS,
)

# Treat a sum as zero below this fraction of its terms' magnitudes: a few hundred double-precision rounding errors.
ROUNDING_TOLERANCE = 1e-13


def select_forecast_amounts(sensitivities: DataFrame) -> DataFrame:
    """Select the delivered amounts used by the forecast and add ``model_input``. Duplicates are preserved."""
    filtered = sensitivities.filter(
        (col("tax_indicator_name") == TAX_INDICATOR)
        & col("scenario_name").isin(*SCENARIO_NAMES)
        & isin_tuples(COMPONENT_COLUMNS, MODEL_INPUTS.values())
    )
    model_input = classify(
        (isin_tuples(COMPONENT_COLUMNS, [components]), name)
        for name, components in MODEL_INPUTS.items()
    )
    return filtered.select(
        *PORTFOLIO_KEY, model_input.alias("model_input"), "scenario_name", "amount"
    )


def join_products(df: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Join each row to every currency and product its portfolio has had. Unmatched portfolios are dropped."""
    products = hierarchy.select(
        "portfolio",
        col("target_currency_name").alias("currency_code"),
        col("product_type_name").alias("product_type"),
    )
    return join_normalized(df, products, ["portfolio"])


def add_group_columns(df: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Enrich rows keyed by country, portfolio and model input with the rest of the nine ``GROUP_KEY`` columns."""
    labels = {
        column: translate(
            "model_input",
            {name: components[i] for name, components in MODEL_INPUTS.items()},
        )
        for i, column in enumerate(COMPONENT_COLUMNS)
    }
    labels |= {
        "tax_indicator_name": lit(TAX_INDICATOR),
        "forecast_type": lit(FORECAST_TYPE),
    }
    value_cols = [name for name in df.columns if name not in MODEL_INPUT_KEY]
    return (
        join_products(df, hierarchy).withColumns(labels).select(*GROUP_KEY, *value_cols)
    )


def with_scenario_attributes(amounts: DataFrame) -> DataFrame:
    """Parse each scenario name into ``scenario_type`` (PARTIAL or RF), the shift ``bp`` and the end ``tenor``."""
    scenarios = literal_table(
        amounts.sparkSession,
        [(name,) for name in SCENARIO_NAMES],
        "scenario_name string",
    )
    is_partial = col("scenario_name").startswith("Partial")
    attributes = {
        "scenario_type": when(is_partial, "PARTIAL").otherwise("RF"),
        "bp": extract_int("scenario_name", r"RF\s*([+-]?\d+)"),
        "tenor": when(
            is_partial, extract_int("scenario_name", r"up to (\d+)yr")
        ).otherwise(BUCKET_TENORS[-1]),
    }
    parsed = amounts.join(broadcast(scenarios.withColumns(attributes)), "scenario_name")
    return parsed.select(*MODEL_INPUT_KEY, "scenario_name", *attributes, "amount")


def to_scenario_points(amounts: DataFrame) -> DataFrame:
    """Key the amounts by shift and tenor instead of scenario name."""
    return with_scenario_attributes(amounts).drop("scenario_name", "scenario_type")


def compute_bucket_values(
    points: DataFrame,
    method: DecumulationMethod,
    then: Transform = lambda buckets: buckets,
) -> DataFrame:
    """Compute the incremental value of each tenor bucket from amounts that are cumulative along the curve.

    The 200 bp shifts are not bucketed and keep their amounts. ``then`` is a follow-up transform within each portfolio.
    """
    bucket_value = (
        when(col("bp").isin(*WING_SHIFTS), col("amount"))
        .otherwise(col("step"))
        .alias("bucket_value")
    )

    def finalize_buckets(increments: DataFrame) -> DataFrame:
        return then(
            increments.select(*MODEL_INPUT_KEY, "bp", "tenor", bucket_value).distinct()
        )

    return decumulate(
        points,
        [*MODEL_INPUT_KEY, "bp"],
        "tenor",
        "amount",
        "step",
        method,
        partition_by=PORTFOLIO_KEY,
        then=finalize_buckets,
    )


def build_bucket_cells(points: DataFrame, method: DecumulationMethod) -> DataFrame:
    """Return the minimum bucket value at each shift, per model input and tenor.

    Each row also has the ``total`` and ``gross`` total across tenors, and the ``parallel`` amounts at 200 bp.
    Model inputs with no 200 bp row are dropped. Only skewed portfolios need a second shuffle.
    """
    return compute_bucket_values(points, method, then=_pivot_buckets)


def _pivot_buckets(buckets: DataFrame) -> DataFrame:
    bucketed_cols = [name for name, bp in GRID.items() if bp in BUCKETED_SHIFTS]
    wing_cols = [name for name, bp in GRID.items() if bp in WING_SHIFTS]
    is_wing = col("bp").isin(*WING_SHIFTS)
    values_by_shift = {
        name: when(col("bp") == GRID[name], col("bucket_value"))
        for name in bucketed_cols + wing_cols
    }
    tenor_index = when(
        ~is_wing, array_position(lit(list(BUCKET_TENORS)), col("tenor")) - 1
    )
    # Aggregate each model input into a single fixed-size row to avoid joining the totals back.
    aggregated = (
        buckets.withColumns(values_by_shift | {"slot": tenor_index})
        .groupBy(*MODEL_INPUT_KEY)
        .agg(
            *(
                pivot_to_vector("min", "slot", name, len(BUCKET_TENORS)).alias(name)
                for name in ("tenor", *bucketed_cols)
            ),
            struct(*(F.sum(name).alias(name) for name in bucketed_cols)).alias("total"),
            struct(*(F.sum(F.abs(name)).alias(name) for name in bucketed_cols)).alias(
                "gross"
            ),
            struct(*(F.min(name).alias(name) for name in wing_cols)).alias("parallel"),
            bool_or(is_wing).alias("has_wing"),
        )
    )
    tenor_rows = inline(arrays_zip("tenor", *bucketed_cols))
    return (
        aggregated.filter("has_wing")
        .select(*MODEL_INPUT_KEY, "total", "gross", "parallel", tenor_rows)
        .dropna(subset=["tenor"])
    )


def extrapolate_wings(
    cells: DataFrame, divisor_factor: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Extrapolate the two 200 bp values to complete the seven-point grid. Missing values are zero-filled only afterwards.

    Each bucket's 50 and 100 bp values are extrapolated linearly to 200 bp, then scaled by the parallel amount
    divided by ``divisor_factor * T100 - 2 * T50``, where T is the total across buckets. A divisor within rounding
    tolerance of zero yields a missing value.
    """

    def extrapolate_wing(direction: str) -> Column:
        extrapolated = 3 * col(f"{direction}_100") - 2 * col(f"{direction}_50")
        divisor = divisor_factor * col(f"total.{direction}_100") - 2 * col(
            f"total.{direction}_50"
        )
        tolerance = ROUNDING_TOLERANCE * (
            col(f"gross.{direction}_100") + col(f"gross.{direction}_50")
        )
        return try_divide(
            extrapolated * col(f"parallel.{direction}_200"),
            when(F.abs(divisor) > tolerance, divisor),
        )

    full_grid = cells.withColumns(
        {
            "neg_200": extrapolate_wing("neg"),
            "base": lit(0.0),
            "pos_200": extrapolate_wing("pos"),
        }
    )
    return full_grid.select(*by, *MODEL_INPUT_KEY, "tenor", *GRID).fillna(
        0.0, list(GRID)
    )


def aggregate_grids(
    grids: DataFrame, hierarchy: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum the grids per series and ``by``. A spline is linear in its values, so grids can be summed before fitting."""
    totals = grids.groupBy(*PORTFOLIO_KEY, *by).agg(
        *(F.sum(name).alias(name) for name in GRID)
    )
    return (
        join_products(totals, hierarchy)
        .dropna(subset=list(SERIES_KEY))
        .select(*SERIES_KEY, *by, *GRID)
    )
