"""Read and write the serving table in a relational database over JDBC."""

import math
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from spendcast.errors import InvalidRequestError, ConfigConflictError
from spendcast.functions.scores import DECILES
from spendcast.functions.text import MAX_TEXT_LENGTH
from spendcast.sources.serving import TABLE_NAME, require_plain_names

JDBC_CONF_PREFIX = "spark.spendcast.jdbc."
DEFAULT_CONNECTIONS = 8
JDBC_BATCH_SIZE = 10_000
ROWS_PER_TRANSACTION = 250_000

_VARCHAR_TYPE = f"VARCHAR({MAX_TEXT_LENGTH})"
_SQL_TYPES = {"string": _VARCHAR_TYPE, "int": "INTEGER", "double": "DOUBLE PRECISION"}


@dataclass(frozen=True)
class DatabaseTable:
    """A table at the JDBC ``url``, with a primary key on customer and indexes on segment and decile.

    Tasks load a staging table over ``connections`` parallel connections. A task retried after its commit inserts
    duplicates, so the staged rows are deduplicated into a new keyed table, one key range per transaction. The new
    table is swapped in only once it is complete, so the existing data survives any failure, even on databases that
    auto-commit DDL. If ``database`` is set and does not exist, it is created.
    """

    url: str = field(repr=False)
    name: str = TABLE_NAME
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS
    database: str | None = None

    def __post_init__(self) -> None:
        require_plain_names(self.name, *filter(None, [self.database]))
        if self.connections < 1:
            raise InvalidRequestError(
                f"at least one connection is needed, got {self.connections}"
            )

    @classmethod
    def from_settings(
        cls, spark: SparkSession, default_url: str | None = None
    ) -> "DatabaseTable":
        """Create an instance from ``url``, ``database`` and ``connections`` under ``spark.spendcast.jdbc``.

        Other settings with that prefix, such as ``user``, are passed as connection properties.
        """
        settings = {
            name: value
            for name, value in spark.conf.getAll.items()
            if name.startswith(JDBC_CONF_PREFIX)
        }
        properties = {
            name.removeprefix(JDBC_CONF_PREFIX): value
            for name, value in settings.items()
        }
        url = properties.pop("url", default_url)
        database = properties.pop("database", None)
        if not url:
            raise ConfigConflictError(
                f"set {JDBC_CONF_PREFIX}url to a database that every executor can reach"
            )
        connections = int(properties.pop("connections", DEFAULT_CONNECTIONS))
        return cls(
            url, properties=properties, connections=connections, database=database
        )

    def replace(self, df: DataFrame) -> None:
        """Recreate the table with the schema and rows of ``df``, which should be read from storage or checkpointed."""
        spark = df.sparkSession
        load_id = uuid.uuid4().hex[:8]
        staging_table, new_table, old_table = (
            f"{self.name}_{role}_{load_id}" for role in ("staged", "built", "retired")
        )
        self._create_database(spark)
        try:
            self._build(df, staging_table, new_table, self._stage(df, staging_table))
            self._swap(spark, new_table, old_table)
            self._drop(spark, old_table)
        finally:
            self._drop(spark, staging_table, new_table)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table in parallel, partitioned on the indexed decile column."""
        properties = {**self.properties, "fetchsize": str(JDBC_BATCH_SIZE)}
        partitions = min(self.connections, DECILES + 1)
        return spark.read.jdbc(
            self.url,
            self._full(self.name),
            "ltv_segment_rank",
            0,
            DECILES + 1,
            partitions,
            properties=properties,
        )

    def _create_database(self, spark: SparkSession) -> None:
        """Create the database if missing. It is usually a schema but a catalog in MySQL; CREATE SCHEMA covers both."""
        if self.database:
            with self._transaction(spark) as connection:
                meta = connection.getMetaData()
                existing = (
                    meta.getSchemas()
                    if meta.supportsSchemasInTableDefinitions()
                    else meta.getCatalogs()
                )
                if _normalize_identifier(meta, self.database) not in _fetch_column(
                    existing, 1
                ):
                    _execute(connection, f"CREATE SCHEMA {self.database}")

    def _stage(self, df: DataFrame, staging_table: str) -> int:
        """Load the staging table, tagging each row with its key range, and return the number of ranges."""
        num_ranges = max(self.connections, math.ceil(df.count() / ROWS_PER_TRANSACTION))
        varchar_columns = ", ".join(
            f"{name} {_VARCHAR_TYPE}" for name, dtype in df.dtypes if dtype == "string"
        )
        df.repartitionByRange(num_ranges, "customer_id").withColumn(
            "key_range", spark_partition_id()
        ).write.options(
            createTableColumnTypes=varchar_columns,
            batchsize=JDBC_BATCH_SIZE,
            numPartitions=self.connections,
        ).jdbc(
            self.url, self._full(staging_table), properties=dict(self.properties)
        )
        return num_ranges

    def _build(
        self, df: DataFrame, staging_table: str, new_table: str, num_ranges: int
    ) -> None:
        def run_in_transaction(*statements: str) -> None:
            with self._transaction(df.sparkSession) as connection:
                quote = connection.getMetaData().getIdentifierQuoteString()
                _execute(
                    connection,
                    *(statement.replace('"', quote) for statement in statements),
                )

        source = self._full(staging_table)
        target = self._full(new_table)
        column_names = ", ".join(f'"{name}"' for name in df.columns)
        column_defs = ", ".join(
            f'"{name}" {_SQL_TYPES[dtype]} NOT NULL' for name, dtype in df.dtypes
        )
        run_in_transaction(
            f'CREATE INDEX {staging_table}_range ON {source} ("key_range")',
            f'CREATE TABLE {target} ({column_defs}, PRIMARY KEY ("customer_id"))',
        )
        insert_prefix = f'INSERT INTO {target} SELECT DISTINCT {column_names} FROM {source} WHERE "key_range" = '
        with ThreadPoolExecutor(self.connections) as pool:
            list(
                pool.map(
                    run_in_transaction,
                    (f"{insert_prefix}{range_id}" for range_id in range(num_ranges)),
                )
            )
        run_in_transaction(
            f'CREATE INDEX {new_table}_segment ON {target} ("business_segment")',
            f'CREATE INDEX {new_table}_decile ON {target} ("ltv_segment_rank")',
        )

    def _swap(self, spark: SparkSession, new_table: str, old_table: str) -> None:
        try:
            with self._transaction(spark) as connection:
                backup_renames = (
                    [(self.name, old_table)]
                    if self._exists(connection, self.name)
                    else []
                )
                self._rename(connection, *backup_renames, (new_table, self.name))
        except BaseException:
            with self._transaction(spark) as connection:
                if self._exists(connection, old_table) and not self._exists(
                    connection, self.name
                ):
                    self._rename(connection, (old_table, self.name))
            raise

    def _rename(self, connection: JavaObject, *renames: tuple[str, str]) -> None:
        """Rename tables with dialect-specific SQL. MySQL cannot roll back DDL, so it uses one atomic statement."""
        product = connection.getMetaData().getDatabaseProductName()
        if product in ("MySQL", "MariaDB"):
            clauses = ", ".join(
                f"{self._full(old)} TO {self._full(new)}" for old, new in renames
            )
            _execute(connection, f"RENAME TABLE {clauses}")
        else:
            template = (
                "RENAME TABLE {} TO {}"
                if product == "Apache Derby"
                else "ALTER TABLE {} RENAME TO {}"
            )
            _execute(
                connection,
                *(template.format(self._full(old), new) for old, new in renames),
            )

    def _drop(self, spark: SparkSession, *tables: str) -> None:
        """Drop the tables that exist, checking first because not every database supports ``DROP TABLE IF EXISTS``."""
        with self._transaction(spark) as connection:
            existing = [table for table in tables if self._exists(connection, table)]
            _execute(
                connection, *(f"DROP TABLE {self._full(table)}" for table in existing)
            )

    def _exists(self, connection: JavaObject, table: str) -> bool:
        meta = connection.getMetaData()
        catalog = connection.getCatalog()
        schema = connection.getSchema()
        if self.database and meta.supportsSchemasInTableDefinitions():
            schema = _normalize_identifier(meta, self.database)
        elif self.database:
            catalog = _normalize_identifier(meta, self.database)
        name = _normalize_identifier(meta, table)
        return name in _fetch_column(
            meta.getTables(catalog, schema, name, None), "TABLE_NAME"
        )

    def _full(self, table: str) -> str:
        return f"{self.database}.{table}" if self.database else table

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Open a transaction on a raw JDBC connection, since Spark's writer cannot create primary keys or indexes."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _execute(connection: JavaObject, *statements: str) -> None:
    with closing(connection.createStatement()) as jdbc_statement:
        for statement in statements:
            jdbc_statement.execute(statement)


def _fetch_column(result_set: JavaObject, column: int | str) -> list[str]:
    with closing(result_set):
        return [result_set.getString(column) for _ in iter(result_set.next, False)]


def _normalize_identifier(meta: JavaObject, name: str) -> str:
    """Convert an unquoted identifier to the case used by the database catalog."""
    if meta.storesUpperCaseIdentifiers():
        return name.upper()
    return name.lower() if meta.storesLowerCaseIdentifiers() else name
