"""Database tables over JDBC: namespaces, whole-table replacement and typed round trips.

Connection address and credentials always come from the caller, as a
``JdbcConnection``; ``connection_from_session`` reads them from the session
configuration (``spark.meterline.jdbc.url``, ``.user``, ``.password``,
``.driver``). Without a configured URL it falls back to an embedded
in-memory Derby database, which only the current JVM can see: fine for a
single-process run, while a cluster configures a real database.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

CONF_PREFIX = "spark.meterline.jdbc."
EMBEDDED_URL = "jdbc:derby:memory:meterline;create=true"
EMBEDDED_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
CATALOG_CLASS = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


@dataclass(frozen=True)
class JdbcConnection:
    url: str
    options: dict = field(default_factory=dict)

    def all_options(self) -> dict:
        return {"url": self.url, **self.options}


def connection_from_session(spark: SparkSession) -> JdbcConnection:
    """The caller's connection settings from the session configuration."""
    url = spark.conf.get(CONF_PREFIX + "url", None)
    opts = {}
    for key in ("user", "password", "driver"):
        value = spark.conf.get(CONF_PREFIX + key, None)
        if value:
            opts[key] = value
    if not url:
        url = EMBEDDED_URL
        opts.setdefault("driver", EMBEDDED_DRIVER)
    return JdbcConnection(url, opts)


def ensure_namespace(spark: SparkSession, conn: JdbcConnection, namespace: str,
                     catalog: str = "meterline_jdbc") -> None:
    """Create ``namespace`` (a database schema) if it is absent, through Spark's JDBC catalog."""
    spark.conf.set(f"spark.sql.catalog.{catalog}", CATALOG_CLASS)
    for key, value in conn.all_options().items():
        spark.conf.set(f"spark.sql.catalog.{catalog}.{key}", value)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {catalog}.{namespace}")


def replace_table(df: DataFrame, conn: JdbcConnection, table: str, column_types: str | None = None,
                  max_connections: int = 8, batch_size: int = 10000) -> None:
    """Replace ``table`` whole with the rows of ``df``.

    The write uses at most ``max_connections`` parallel connections, so a
    large input does not open one connection per partition against the
    database. ``column_types`` declares database column types (DDL form).
    """
    writer = (df.write.format("jdbc").mode("overwrite").options(**conn.all_options())
              .option("dbtable", table).option("numPartitions", max_connections)
              .option("batchsize", batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


def declared_types_supported(conn: JdbcConnection) -> bool:
    """Whether declared VARCHAR columns can take NULLs through Spark's writer.

    Spark's Derby dialect binds NULL strings as CLOB, which Derby refuses for
    a VARCHAR column, so on Derby string columns keep the dialect's CLOB type.
    """
    return not conn.url.startswith("jdbc:derby:")


def read_table(spark: SparkSession, conn: JdbcConnection, table: str, custom_schema: str | None = None) -> DataFrame:
    """Read ``table`` back; ``custom_schema`` overrides the Spark types of listed columns."""
    reader = spark.read.format("jdbc").options(**conn.all_options()).option("dbtable", table)
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    return reader.load()
