"""JDBC sink for publishing to a relational database table."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from datetime import datetime
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tenorline.errors import GrainError
from tenorline.functions.dates import stamp_literal
from tenorline.operators.reshape import literal_table
from tenorline.runtime.scratch import materialize


class JdbcTable:
    """A database table with atomic batch appends. The table is created if it does not exist.

    ``options`` are Spark's JDBC options, such as ``user``, ``password``, ``batchsize`` and ``numPartitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        schema: StructType | str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.table = table
        self._options = dict(options or {})
        literal_table(spark, [], schema).write.jdbc(url, table, "ignore", self._options)

    def read(self) -> DataFrame:
        return self._reader().option("dbtable", self.table).load()

    def high_watermark(self, column: str) -> datetime | None:
        """Return the maximum of a timestamp column, computed in the database, or None if the table is empty."""
        with self._connect() as connection:
            query = f"SELECT MAX({_quote_identifier(connection, column)}) AS watermark FROM {self.table}"
        return self._reader().option("query", query).load().first()[0]

    def holds(self, column: str, timestamp: datetime) -> bool:
        """Return whether any row has ``timestamp`` in ``column``."""
        with self._connect() as connection:
            query = f"SELECT DISTINCT {_quote_identifier(connection, column)} AS stamp FROM {self.table}"
        timestamps_df = (
            self._reader().options(query=query, pushDownPredicate="false").load()
        )
        return not timestamps_df.filter(
            col("stamp") == stamp_literal(timestamp)
        ).isEmpty()

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append ``df`` in a single transaction.

        Spark tasks commit independently, and a retried task may commit twice. The rows are therefore written to a
        staging table, validated by row count and then copied to the target with a single INSERT.
        """
        batch_df = materialize(df, "outbound")
        staging_table = f"{self.table}_staging_{uuid4().hex[:12]}"
        batch_df.limit(0).write.jdbc(
            self.url, staging_table, "errorifexists", self._options
        )
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            try:
                batch_df.write.jdbc(self.url, staging_table, "append", self._options)
                staged_count = (
                    self._reader()
                    .option("query", f"SELECT COUNT(*) AS n FROM {staging_table}")
                    .load()
                    .first()[0]
                )
                if staged_count != (expected_count := batch_df.count()):
                    raise GrainError(
                        f"Load {load_id} has {expected_count} rows, but {staged_count} reached the database"
                    )
                columns = ", ".join(
                    _quote_identifier(connection, name) for name in df.columns
                )
                statement.executeUpdate(
                    f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging_table}"
                )
            finally:
                statement.executeUpdate(f"DROP TABLE {staging_table}")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url, preferTimestampNTZ="true", **self._options
        )

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._options)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


def _quote_identifier(connection: JavaObject, column: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}{column}{quote}"
