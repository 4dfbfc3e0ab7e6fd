"""Publish the star schema to a SQL database over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from playledger.functions.numbers import finite_or_null
from playledger.schemas import STAR_TABLES
from playledger.session import require
from playledger.sources.workspace import is_local_mode
from playledger.warehouse.screening import times_as_text

logger = logging.getLogger(__name__)

JDBC_CONFIG_PREFIX = "spark.playledger.jdbc."
MAX_PUBLISH_ATTEMPTS = 3

_TOTALS_SCHEMA = "table_name string, row_count bigint, play_sum bigint, load_sum bigint, null_plays bigint"


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC connection settings. Fields that may contain credentials are excluded from ``repr``.

    ``ssl_mode`` and ``connect_timeout_seconds`` are sent under PostgreSQL's property names. For a
    database that uses different names, set them to None and use ``properties``.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    schema: str | None = None
    ssl_mode: str | None = "require"
    connect_timeout_seconds: int | None = 30
    connections: int = 8
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        require(url=self.url)
        if self.user:
            require(password=self.password)

    @classmethod
    def from_session(cls, spark: SparkSession) -> DatabaseConfig:
        """Build a config from the session's ``spark.playledger.jdbc.*`` settings.

        Without a URL, local mode falls back to an in-memory Derby database that is not visible to
        other processes. On a cluster, the URL is required.
        """
        keys = (
            "url",
            "user",
            "password",
            "schema",
            "ssl_mode",
            "connect_timeout_seconds",
        )
        settings = {key: spark.conf.get(JDBC_CONFIG_PREFIX + key, None) for key in keys}
        if settings["url"] or not is_local_mode(spark):
            require(**{JDBC_CONFIG_PREFIX + "url": settings["url"]})
            return cls(
                **{key: value for key, value in settings.items() if value is not None}
            )
        # Without this, Derby leaves a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls("jdbc:derby:memory:playledger;create=true", ssl_mode=None)

    def options(self) -> dict[str, str]:
        """Return the connection options for Spark's JDBC data source."""
        jdbc_options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "sslmode": self.ssl_mode,
            "connectTimeout": self.connect_timeout_seconds,
            **self.properties,
        }
        return {
            key: str(value) for key, value in jdbc_options.items() if value is not None
        }

    def name(self, table_name: str) -> str:
        """Return the table name, qualified with the schema if one is set."""
        return f"{self.schema}.{table_name}" if self.schema else table_name

    def quoted(self, spark: SparkSession, column: str) -> str:
        """Quote a column name using the database's JDBC dialect."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return spark.read.format("jdbc").options(**self.options()).load(query=sql)


def publish_star(
    database: DatabaseConfig, staged_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Overwrite the three tables, dimensions first, and return their totals from the database."""
    totals = [
        (table.name, *publish(database, table.name, staged_tables[table.name]))
        for table in STAR_TABLES
    ]
    return staged_tables[STAR_TABLES[0].name].sparkSession.createDataFrame(
        totals, _TOTALS_SCHEMA
    )


def publish(database: DatabaseConfig, table_name: str, df: DataFrame) -> Row:
    """Create or truncate a table, preserving its definition, then load it and return its totals.

    Each task commits independently, so losing an executor just after a commit makes Spark insert
    duplicate rows. A row count mismatch detects this and triggers a full reload of the table.
    """
    expected_count = df.count()
    finite_doubles = {
        name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"
    }
    writer = (
        times_as_text(df)
        .withColumns(finite_doubles)
        .write.format("jdbc")
        .options(**database.options())
        .options(
            dbtable=database.name(table_name),
            truncate=True,
            numPartitions=database.connections,
        )
    )
    for _ in range(MAX_PUBLISH_ATTEMPTS):
        writer.save(mode="overwrite")
        totals = query_table_totals(df.sparkSession, database, table_name)
        if totals.row_count == expected_count:
            return totals
        logger.warning(
            "%s holds %d rows instead of %d",
            table_name,
            totals.row_count,
            expected_count,
        )
    raise RuntimeError(
        f"{table_name} did not arrive whole in {MAX_PUBLISH_ATTEMPTS} attempts"
    )


def query_table_totals(
    spark: SparkSession, database: DatabaseConfig, table_name: str
) -> Row:
    """Compute a table's totals in the database so that only one row is transferred."""
    play_col = database.quoted(spark, "play_count")
    load_col = database.quoted(spark, "load_count")
    query = (
        f"SELECT COUNT(*) AS all_rows, COUNT({play_col}) AS with_plays, "
        f"SUM(CAST({play_col} AS DECIMAL(20))) AS plays, SUM(CAST({load_col} AS DECIMAL(20))) AS loads "
        f"FROM {database.name(table_name)}"
    )
    totals = database.query(spark, query).first()
    row_count, non_null_plays, play_sum, load_sum = (
        int(value or 0) for value in totals
    )
    return Row(
        row_count=row_count,
        play_sum=play_sum,
        load_sum=load_sum,
        null_plays=row_count - non_null_plays,
    )
