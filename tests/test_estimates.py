"""Validate queries with no SQL equivalent against brute-force results over SQL-computed losses."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tenorline.operators.reshape import literal_table
from tenorline.plans.capital import queries as capital
from tenorline.plans.capital.settings import GRID, SERIES_KEY
from tenorline.plans.capital.sql import SENSITIVITY_GRID_SQL
from tenorline.plans.feeds import queries as feeds
from tenorline.plans.hedge import queries as hedge
from tenorline.plans.hedge import sql
from tenorline.plans.hedge.model import HedgeModel
from tenorline.plans.hedge.proxy import KEY_RATES, score_scenarios, train_loss_proxy
from tenorline.plans.hedge.settings import (
    COMPONENT_COLUMNS,
    CURRENCY_COLUMN,
    HOLDING_KEY,
)
from tenorline.plans.hedge.tail import bootstrap_rank
from tenorline.plans.sql import clean_code_sql, round_half_up_sql, normalize_text_sql
from tenorline.sources.outputs import Audit, StageStore
from tenorline.sources.tables import Tables
from tests import brute_force
from tests.builders import QUARTER_END, RUN_DATE, build_edge_case_sources, write_tables
from tests.support import run_sql


def query_to_pandas(query: str, data_dir: str) -> pd.DataFrame:
    return run_sql(query, data_dir).to_pandas()


def query_sorted_groups(
    query: str, keys: str, value: str, data_dir: str
) -> dict[tuple, list[float]]:
    table = run_sql(
        f"SELECT {keys}, list({value} ORDER BY {value}) FROM ({query}) GROUP BY ALL",
        data_dir,
    )
    return {tuple(key): values for *key, values in map(dict.values, table.to_pylist())}


def assert_near_quantile(
    estimate: float, sorted_values: list[float], quantile: float, tolerance: float
) -> None:
    count = len(sorted_values)
    allowed = sorted_values[
        max(math.floor((quantile - tolerance) * count), 1)
        - 1 : math.ceil((quantile + tolerance) * count)
    ]
    assert estimate in allowed or (math.isnan(estimate) and math.isnan(allowed[-1]))


def bootstrap_rank_cdf(rank: int, count: int) -> float:
    """Return the probability that the 95th percentile of ``count`` draws with replacement has rank <= ``rank``."""
    p95_rank = (count * 95 + 99) // 100
    outcomes = sum(
        math.comb(count, k) * rank**k * (count - rank) ** (count - k)
        for k in range(p95_rank, count + 1)
    )
    return outcomes / count**count


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(build_edge_case_sources(spark), tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["odd_dir", "medium_dir", "rough_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["odd_dir", "medium_dir"])
def finite_dir(request) -> str:
    """Return a data directory with no NaN shocks, since least squares is undefined for NaN."""
    return request.getfixturevalue(request.param)


def test_loss_percentile_estimates(spark, data_dir):
    losses = query_sorted_groups(
        sql.SCENARIO_LOSSES_SQL,
        ", ".join(HOLDING_KEY),
        " + ".join(COMPONENT_COLUMNS),
        data_dir,
    )
    result = hedge.approx_loss_percentiles(spark, data_dir).collect()
    assert {row[:4]: row.scenario_count for row in result} == {
        key: len(values) for key, values in losses.items()
    }
    for row in result:
        sorted_losses = np.float32(losses[row[:4]]).tolist()
        assert_near_quantile(
            float(np.float32(row.p95_loss)), sorted_losses, 0.95, 0.001
        )
        assert_near_quantile(
            float(np.float32(row.p99_loss)), sorted_losses, 0.99, 0.001
        )


def test_shock_quantile_estimates(spark, data_dir):
    keys = f"effective_date, ingestion_ts, {clean_code_sql('currency')}, {round_half_up_sql('tenor', 6)}"
    shocks = query_sorted_groups(
        "FROM rate_shocks WHERE shocks IS NOT NULL", keys, "shocks", data_dir
    )
    result = feeds.approx_shock_quantiles(spark, data_dir).collect()
    expected = {
        key: (len(values), values[0], values[-1]) for key, values in shocks.items()
    }
    np.testing.assert_equal({row[:4]: row[4:7] for row in result}, expected)
    for row in result:
        for estimate, quantile in [(row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)]:
            assert_near_quantile(estimate, shocks[row[:4]], quantile, 0.005)


def test_cardinality_estimates(spark, data_dir):
    query = f"""
        SELECT 'rate_shocks', effective_date, ingestion_ts, count(*), count(DISTINCT scenario)
        FROM rate_shocks GROUP BY ALL
        UNION ALL
        SELECT 'sensitivities', reporting_date, ingestion_ts, count(*), count(DISTINCT {normalize_text_sql("portfolio")})
        FROM sensitivities GROUP BY ALL"""
    expected = {
        tuple(load): cardinality
        for *load, cardinality in map(dict.values, run_sql(query, data_dir).to_pylist())
    }
    result = {
        row[:4]: row.distinct_keys
        for row in feeds.approx_load_cardinality(spark, data_dir).collect()
    }
    assert result == pytest.approx(expected, rel=0.05, abs=2)


def test_bootstrap_ranks_match_tail_probabilities_across_sample_sizes(spark):
    counts = literal_table(
        spark, [(count,) for count in [*range(1, 301), 999, 2000]], "n bigint"
    )
    ranks = counts.select(
        "n",
        *(
            bootstrap_rank(col("n"), 0.95, probability)
            for probability in (0.025, 0.975)
        ),
    )
    for count, lower, upper in ranks.collect():
        assert (
            bootstrap_rank_cdf(lower, count) >= 0.015
            and bootstrap_rank_cdf(lower - 1, count) <= 0.035
        )
        assert (
            bootstrap_rank_cdf(upper - 1, count) <= 0.985
            and bootstrap_rank_cdf(upper, count) >= 0.965
        )


def test_confidence_intervals(spark, finite_dir):
    losses = query_sorted_groups(
        sql.REPORTING_LOSSES_SQL, CURRENCY_COLUMN, "losses_ha", finite_dir
    )
    result = hedge.at_risk_confidence_interval(spark, finite_dir).collect()
    assert {row[:1] for row in result} == set(losses)
    for currency, count, at_risk, lower, upper in result:
        sorted_losses = np.array(losses[currency,])
        assert count == len(sorted_losses) and lower <= at_risk <= upper
        assert at_risk == pytest.approx(sorted_losses[(count * 95 + 99) // 100 - 1])
        lower_ranks, upper_ranks = (
            (np.flatnonzero(np.isclose(sorted_losses, v, rtol=1e-9)) + 1).tolist()
            for v in (lower, upper)
        )
        assert (
            bootstrap_rank_cdf(lower_ranks[-1], count) >= 0.005
            and bootstrap_rank_cdf(lower_ranks[0] - 1, count) <= 0.05
        )
        assert (
            bootstrap_rank_cdf(upper_ranks[0] - 1, count) <= 0.995
            and bootstrap_rank_cdf(upper_ranks[-1], count) >= 0.95
        )


def load_shock_matrices(data_dir: str) -> dict[str, pd.DataFrame]:
    """Return a shock matrix for each currency, with one row per scenario and one column per tenor."""
    cube = query_to_pandas(sql.SHOCK_CUBE_SQL, data_dir).dropna()
    return {
        currency: group.set_index(["scenario", "tenor"]).shocks.unstack()
        for currency, group in cube.groupby("currency")
    }


def test_overlays_minimize_loss_within_limit(spark, finite_dir):
    keys = f"{normalize_text_sql('portfolio')} AS name, {CURRENCY_COLUMN}"
    total_loss_sql = f"SELECT {keys}, scenario, sum(loss) AS loss FROM ({sql.LINEAR_LOSSES_SQL}) GROUP BY ALL"
    losses = query_to_pandas(total_loss_sql, finite_dir)
    losses = dict(
        list(losses.set_index("scenario").groupby(["name", CURRENCY_COLUMN]).loss)
    )
    exposures = query_sorted_groups(
        sql.PARTIAL_DV01_SQL, keys, "abs(sum_partial_dv01)", finite_dir
    )
    shocks = load_shock_matrices(finite_dir)
    result = hedge.hedge_overlay(spark, finite_dir).collect()
    assert {row[:2] for row in result} == set(losses)
    for portfolio, currency, limit, rms_before, rms_after, *overlays in result:
        loss = losses[portfolio, currency].fillna(0)
        design_matrix = 100 * shocks.get(currency, shocks["USD"]).reindex(
            index=loss.index, columns=[2, 5, 10, 30]
        ).fillna(0)
        min_residual_norm = brute_force.min_bounded_residual_norm(
            design_matrix.to_numpy(), loss.to_numpy(), limit
        )
        assert (
            limit == pytest.approx(0.05 * sum(exposures[portfolio, currency]))
            and max(map(abs, overlays)) <= limit
        )
        assert rms_before == pytest.approx(np.sqrt((loss**2).mean()))
        assert rms_after == pytest.approx(
            np.sqrt(((loss + design_matrix @ overlays) ** 2).mean())
        )
        assert rms_after == pytest.approx(min_residual_norm / np.sqrt(len(loss)))


def test_principal_components(spark, finite_dir):
    result = (
        hedge.shock_principal_components(spark, finite_dir)
        .toPandas()
        .sort_values(["component", "tenor"])
    )
    shocks = {
        name: matrix.dropna()
        for name, matrix in load_shock_matrices(finite_dir).items()
        if len(matrix.dropna()) > 3
    }
    assert set(result.currency) == set(shocks)
    for currency, complete_shocks in shocks.items():
        components = result[result.currency == currency]
        eigenvalues, eigenvectors = np.linalg.eigh(complete_shocks.cov())
        top_eigenvalues = eigenvalues[:-4:-1].repeat(len(eigenvalues))
        eigenvectors = eigenvectors[:, :-4:-1]
        loadings = components.loading.to_numpy().reshape(3, -1)
        assert (
            set(components.scenario_count) == {len(complete_shocks)}
            and components.tenor.tolist() == list(complete_shocks.columns) * 3
        )
        np.testing.assert_allclose(loadings @ loadings.T, np.eye(3), atol=1e-9)
        if len(complete_shocks.drop_duplicates()) == 1:
            assert (
                set(components.eigenvalue) == {0}
                and components.variance_share.isna().all()
            )
        else:
            np.testing.assert_allclose(components.eigenvalue, top_eigenvalues)
            np.testing.assert_allclose(
                components.variance_share, top_eigenvalues / eigenvalues.sum()
            )
            np.testing.assert_allclose(
                loadings, (eigenvectors * np.sign(eigenvectors[0])).T, atol=1e-8
            )


def test_scenario_clusters_converge_and_are_no_worse_than_quantile_buckets(
    spark, data_dir
):
    losses = query_to_pandas(sql.REPORTING_LOSSES_SQL, data_dir).dropna(
        subset=CURRENCY_COLUMN
    )
    vectors = losses.pivot(
        index="scenario", columns=CURRENCY_COLUMN, values="losses_ha"
    ).fillna(0)
    result = (
        hedge.scenario_clusters(spark, data_dir)
        .toPandas()
        .set_index("scenario")
        .sort_index()
    )
    assert result.index.equals(vectors.index) and result.cluster_id.nunique() == 8
    centroids = vectors.groupby(result.cluster_id).mean()
    distances = pd.DataFrame(
        {
            label: np.linalg.norm(vectors - centroid, axis=1)
            for label, centroid in centroids.iterrows()
        }
    )
    expected_distances = [
        distances[label][i] for i, label in enumerate(result.cluster_id)
    ]
    np.testing.assert_allclose(result.centre_distance, expected_distances, atol=1e-4)
    assert (distances.idxmin(axis=1).to_numpy() == result.cluster_id).mean() >= 0.98
    buckets = 8 * (vectors.sum(axis=1).rank(method="first") - 1) // len(vectors)
    wcss = [
        brute_force.within_cluster_sum_of_squares(vectors.values, labels.values)
        for labels in (result.cluster_id, buckets)
    ]
    assert wcss[0] <= wcss[1]
    for label, members in result.groupby("cluster_id"):
        assert label == members.index.min() and set(members.cluster_size) == {
            len(members)
        }
        min_distance = pytest.approx(members.centre_distance.min())
        assert members[members.is_representative].centre_distance.tolist() == [
            min_distance
        ]


def test_loss_proxy_predicts_holdout_folds_and_scores_new_scenarios(
    spark, finite_dir, tmp_path
):
    model = HedgeModel(Tables.in_folder(spark, finite_dir), [QUARTER_END])
    result = train_loss_proxy(
        model, StageStore(spark, str(tmp_path), Audit.for_run(RUN_DATE))
    ).predictions.toPandas()
    losses = (
        query_to_pandas(sql.REPORTING_LOSSES_SQL, finite_dir)
        .set_index([CURRENCY_COLUMN, "scenario"])
        .losses_ha
    )
    shocks = load_shock_matrices(finite_dir)
    full_fit_weights = {}
    assert set(result[CURRENCY_COLUMN]) == set(shocks)
    for currency, predictions in result.sort_values("scenario").groupby(
        CURRENCY_COLUMN
    ):
        rates = shocks[currency][[2, 5, 10, 20]].dropna()
        features = np.column_stack([np.ones(len(rates)), rates, rates[10] ** 2])
        target = losses[currency][rates.index]
        np.testing.assert_allclose(predictions.actual_loss, target, atol=1e-6)
        for fold in range(5):
            is_holdout = rates.index % 5 == fold
            weights, _, rank, _ = np.linalg.lstsq(
                features[~is_holdout], target[~is_holdout]
            )
            expected = (
                features[is_holdout] @ weights if rank == features.shape[1] else np.nan
            )
            np.testing.assert_allclose(
                predictions[predictions.fold == fold].predicted_loss,
                expected,
                rtol=1e-6,
                atol=1e-4,
            )
        full_fit_weights[currency] = np.linalg.lstsq(features, target)[0]

    currencies = literal_table(spark, [("USD",), ("XXX",)], f"{CURRENCY_COLUMN} string")
    new_scenarios = currencies.withColumns(dict.fromkeys(KEY_RATES, lit(2.0)))
    scored = score_scenarios(
        new_scenarios, spark.read.parquet(str(tmp_path / "loss_proxy"))
    ).select(CURRENCY_COLUMN, "predicted_loss")
    assert dict(scored.collect()) == {
        "USD": pytest.approx(full_fit_weights["USD"] @ [1, 2, 2, 2, 2, 4]),
        "XXX": None,
    }


def test_loss_proxy_explains_most_variance_in_realistic_scenarios(spark, medium_dir):
    result = hedge.loss_proxy_model(spark, medium_dir).toPandas()
    assert (
        (result.predicted_loss - result.actual_loss) ** 2
    ).mean() < 0.1 * result.actual_loss.var()


def test_reverse_stress_shifts(spark, data_dir):
    grids = (
        query_to_pandas(SENSITIVITY_GRID_SQL, data_dir)
        .groupby(list(SERIES_KEY))[list(GRID)]
        .sum()
    )
    result = {
        row[:4]: row[4:]
        for row in capital.reverse_stress_shift(spark, data_dir).collect()
    }
    expected = {
        key: brute_force.first_crossings(grid, -100_000)
        for key, grid in grids.iterrows()
    }
    assert any(up or down for up, down in expected.values())
    assert result == {
        key: pytest.approx(shifts, abs=1e-4) for key, shifts in expected.items()
    }
