"""Scenario reduction using principal component analysis and clustering."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_prepend,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from tenorline.functions.numbers import is_finite
from tenorline.functions.vectors import dense_vector
from tenorline.operators.clustering import refine_clusters
from tenorline.operators.least_squares import principal_axes, triangular_factors
from tenorline.operators.ordered import with_position
from tenorline.operators.sizing import broadcast_if_small
from tenorline.plans.hedge import scenarios
from tenorline.plans.hedge.model import HedgeModel
from tenorline.plans.hedge.settings import CURRENCY_COLUMN, QUARTER_COLUMN
from tenorline.runtime.scratch import materialize

log = logging.getLogger(__name__)


def compute_principal_components(
    shocks: DataFrame, decimal_places: int, num_components: int = 3
) -> DataFrame:
    """Compute the top principal components (level, slope and curvature), one row per currency, component and tenor.

    Scenarios missing any of their currency's tenors are excluded. A currency needs at least ``num_components`` tenors
    and ``num_components + 1`` complete scenarios.
    """
    valid_shocks = shocks.dropna(subset=["currency", "scenario"]).filter(
        "tenor IS NOT NULL AND shocks IS NOT NULL"
    )
    curve_points = scenarios.clean_shocks(
        valid_shocks.select("currency", "tenor").distinct(), decimal_places
    )
    tenors = curve_points.groupBy("currency").agg(
        sort_array(collect_set("tenor")).alias("tenors")
    )
    tenors = broadcast_if_small(materialize(tenors, "tenors"))
    curves = (
        scenarios.build_shock_cube(valid_shocks, decimal_places)
        .groupBy("currency", "scenario")
        .agg(
            sort_array(collect_list(struct("tenor", "shocks")))["shocks"].alias(
                "shocks"
            )
        )
    )
    complete_curves = curves.join(tenors, "currency").filter(
        size("shocks") == size("tenors")
    )
    factors = triangular_factors(
        complete_curves, ["currency"], array_prepend("shocks", 1.0)
    ).join(tenors, "currency")
    components = factors.filter(
        (size("tenors") >= num_components) & (col("row_count") > num_components)
    ).select(
        "currency",
        "tenors",
        "row_count",
        posexplode(principal_axes("factor", num_components)).alias("index", "axis"),
    )
    loadings = arrays_zip(
        col("tenors").alias("tenor"), col("axis.loadings").alias("loading")
    )
    return components.select("*", inline(loadings)).select(
        "currency",
        (col("index") + 1).alias("component"),
        "tenor",
        col("row_count").alias("scenario_count"),
        (col("axis.scatter") / (col("row_count") - 1)).alias("eigenvalue"),
        try_divide("axis.scatter", "axis.total_scatter").alias("variance_share"),
        "loading",
    )


def cluster_scenarios(
    model: HedgeModel, num_clusters: int = 8, unsettled_share: float = 0.015
) -> DataFrame:
    """Cluster scenarios by their per-currency losses and flag one representative per cluster.

    Clusters are initialized from quantile buckets of total loss, so the result is deterministic and its within-cluster
    variance is no higher than that of the buckets.
    """
    ranked = with_position(
        _build_loss_vectors(model.reporting_losses),
        [QUARTER_COLUMN],
        ["total", "scenario"],
    )
    bucket = expr(f"{num_clusters} * (position - 1) div group_size").alias("cluster")
    initial_assignments = materialize(
        ranked.select("scenario", "losses", bucket), "bands"
    )
    assignments = materialize(
        refine_clusters(
            initial_assignments, "losses", "cluster", num_clusters, unsettled_share
        ),
        "members",
    )
    return _add_cluster_stats(assignments)


def _add_cluster_stats(assignments: DataFrame) -> DataFrame:
    """Add cluster ID, size, centroid distance and a representative flag. Broadcast tables have one row per cluster."""
    exploded_losses = assignments.select(
        "cluster", "scenario", posexplode_outer("losses").alias("index", "loss")
    )
    dimension_stats = exploded_losses.groupBy("cluster", "index").agg(
        F.min("scenario").alias("first"),
        count("*").alias("members"),
        F.sum("loss").alias("total"),
    )
    clusters = dimension_stats.groupBy("cluster").agg(
        F.min("first").alias("cluster_id"),
        F.max("members").alias("cluster_size"),
        array_compact(
            sort_array(collect_list(struct("index", "total")))["total"]
        ).alias("sums"),
    )
    deviations = zip_with(
        "losses", "sums", lambda loss, total: loss - total / col("cluster_size")
    )
    distance = sqrt(aggregate(deviations, lit(0.0), lambda acc, x: acc + x * x))
    with_distance = assignments.join(broadcast(clusters), "cluster").withColumn(
        "centre_distance", distance
    )
    # Cast to single precision so distances that differ only by floating-point summation order are treated as ties.
    nearest_scenario = min_by(
        "scenario", struct(col("centre_distance").cast("float"), "scenario")
    )
    representatives = with_distance.groupBy("cluster").agg(
        nearest_scenario.alias("representative")
    )
    return with_distance.join(broadcast(representatives), "cluster").select(
        "scenario",
        "cluster_id",
        "cluster_size",
        "centre_distance",
        (col("scenario") == col("representative")).alias("is_representative"),
    )


def _build_loss_vectors(reporting_losses: DataFrame) -> DataFrame:
    """Materialize each scenario's per-currency ``losses`` and ``total``, treating missing or non-finite losses as 0."""
    losses = materialize(
        reporting_losses.select(
            QUARTER_COLUMN, CURRENCY_COLUMN, "scenario", "losses_ha"
        ),
        "currency_losses",
    )
    by_currency = losses.dropna(subset=[CURRENCY_COLUMN]).groupBy(
        QUARTER_COLUMN, CURRENCY_COLUMN
    )
    currencies = materialize(
        by_currency.agg(count_if(~is_finite("losses_ha")).alias("replaced")),
        "currencies",
    )
    num_dimensions, num_non_finite = currencies.agg(
        count("*"), F.sum("replaced")
    ).first()
    log.log(
        logging.WARNING if num_non_finite else logging.INFO,
        "%d NaN or infinite losses count as 0",
        num_non_finite or 0,
    )
    indexed_losses = losses.join(
        with_position(currencies, [QUARTER_COLUMN], [CURRENCY_COLUMN]),
        [QUARTER_COLUMN, CURRENCY_COLUMN],
        "left",
    )
    vector = dense_vector(
        when(is_finite("losses_ha"), col("position") - 1),
        col("losses_ha"),
        num_dimensions,
    )
    vectors = indexed_losses.groupBy(QUARTER_COLUMN, "scenario").agg(
        vector.alias("losses")
    )
    total = aggregate("losses", lit(0.0), lambda acc, x: acc + x)
    return materialize(vectors.withColumn("total", total), "loss_vectors")
