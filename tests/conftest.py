"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tenorline.runtime.session import build_session
from tenorline.sources.schemas import SCHEMAS

pytest.register_assert_rewrite("tests.support")

SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)

NON_NULL_COLUMNS = {"ingestion_ts", "feed", "dim_name", "member_key"}
NAN_COLUMN_BY_TABLE = {
    "sensitivities": "amount",
    "rate_shocks": "shocks",
    "average_shocks": "avg_shocks",
}
SKEWED_KEY_BY_TABLE = {
    "dv01_positions": "legal_id",
    "rate_shocks": "scenario",
    "sensitivities": "portfolio",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        # Avoid truncation, since tests look for full paths in query plans.
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Toronto",
        "spark.driver.extraJavaOptions": f"{SHORT_RUN_JVM_OPTIONS} -Dderby.stream.error.file={tmp_dir / 'derby.log'}",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    """Copy the small tables, injecting synthetic nulls, NaNs, duplicates, conflicting rows and key skew."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)

    def inject_value(table: pa.Table, column: str, fraction: float, value) -> pa.Table:
        updated = pc.if_else(
            rng.random(len(table)) < fraction,
            pa.scalar(value, table[column].type),
            table[column],
        )
        return table.set_column(table.column_names.index(column), column, updated)

    def sample_rows(table: pa.Table, fraction: float) -> pa.Table:
        return table.take(rng.integers(len(table), size=int(len(table) * fraction)))

    for name in SCHEMAS:
        table = pq.read_table(Path(small_dir, f"{name}.parquet"))
        if key := SKEWED_KEY_BY_TABLE.get(name):
            hot_value = table[key].drop_null()[0].as_py()
            table = pa.concat_tables(
                [table, inject_value(sample_rows(table, 0.5), key, 1.0, hot_value)]
            )
        table = pa.concat_tables([table, sample_rows(table, 0.05)])
        for column in table.column_names:
            if column not in NON_NULL_COLUMNS:
                table = inject_value(table, column, 0.015, None)
        if name in NAN_COLUMN_BY_TABLE:
            table = inject_value(table, NAN_COLUMN_BY_TABLE[name], 0.002, float("nan"))
        pq.write_table(
            table.take(rng.permutation(len(table))), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
