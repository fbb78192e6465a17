"""Export tables to a relational database over JDBC.

Executors bulk-insert rows into a staging table in parallel. The database then moves them into
the target table in a single transaction, so readers see the update atomically.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chatmart import files
from chatmart.scratch import is_local, create_scratch_dir
from chatmart.sources.tables import write_table

SETTINGS_PREFIX = "spark.chatmart.jdbc."

_DEFAULT_OPTIONS = {"batchsize": "10000", "numPartitions": "16"}
# Key columns need an indexable type; other string columns use the database's unbounded text type.
_KEY_TEXT_TYPE = "VARCHAR(255)"
_INSERT_ATTEMPTS = 3


class Database:
    """Database client configured with Spark JDBC `options` such as `url`, `user` and `password`."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self.spark = spark
        self._options = {**_DEFAULT_OPTIONS, **options}
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            options["url"]
        )

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Create a client from the session's `spark.chatmart.jdbc.*` settings.

        In local mode with no `url` set, falls back to a new embedded Derby database for trial runs.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" in options:
            return cls(spark, options)
        scheme, _, db_dir = files.qualify_path(
            spark, create_scratch_dir(spark, "database")
        ).partition(":")
        if not is_local(spark) or scheme != "file":
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors reach"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.file", files.join(db_dir, "derby.log")
        )
        return cls(
            spark, {"url": f"jdbc:derby:{files.join(db_dir, 'chatmart')};create=true"}
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.read.load(format="jdbc", dbtable=table, **self._options)

    def count(self, table: str) -> int:
        with self._transaction() as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result.next()
            return result.getLong(1)

    def deliver(
        self,
        rows: DataFrame,
        table: str,
        key: Sequence[str] = (),
        replace: bool = False,
    ) -> int:
        """Upsert rows by `key`, or overwrite all rows if `key` is empty or `replace` is set.

        Creates the table if it does not exist. Returns the number of rows written.
        """
        if not self.has_table(table):
            return self._insert(rows, table, key, "errorifexists")
        staging_table = f"{table}_incoming"
        row_count = self._insert(rows, staging_table, key, "overwrite")
        delete_sql = f"DELETE FROM {table}"
        if key and not replace:
            join_condition = " AND ".join(
                f"{staging_table}.{c} = {table}.{c}" for c in self._quoted(key)
            )
            delete_sql += (
                f" WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {join_condition})"
            )
        columns = ", ".join(self._quoted(rows.columns))
        with self._transaction() as statement:
            statement.executeUpdate(delete_sql)
            statement.executeUpdate(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
            )
            statement.executeUpdate(f"DROP TABLE {staging_table}")
        return row_count

    def _insert(
        self, rows: DataFrame, table: str, key: Sequence[str], mode: str
    ) -> int:
        """Insert each row exactly once into a new table.

        If an executor is lost just after committing, the task retry inserts duplicates.
        A row count check detects this, and the table is then rewritten.
        """
        options = {**self._options, "dbtable": table}
        if string_keys := [
            name for name, dtype in rows.dtypes if name in key and dtype == "string"
        ]:
            options["createTableColumnTypes"] = ", ".join(
                f"{c} {_KEY_TEXT_TYPE}" for c in string_keys
            )
        expected_count = rows.count()
        for attempt in range(_INSERT_ATTEMPTS):
            write_table(rows, None, "overwrite" if attempt else mode, "jdbc", **options)
            if self.count(table) == expected_count:
                break
        else:
            raise RuntimeError(
                f"{table} does not hold the {expected_count} rows that were sent"
            )
        if key:
            columns = ", ".join(self._quoted(key))
            with self._transaction() as statement:
                statement.executeUpdate(
                    f"CREATE INDEX {table}_key ON {table} ({columns})"
                )
        return expected_count

    def has_table(self, table: str) -> bool:
        with self._transaction() as statement:
            connection = statement.getConnection()
            metadata = connection.getMetaData()
            table_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            return metadata.getTables(
                connection.getCatalog(), connection.getSchema(), table_name, None
            ).next()

    def _quoted(self, columns: Sequence[str]) -> list[str]:
        return [self._dialect.quoteIdentifier(column) for column in columns]

    @contextmanager
    def _transaction(self) -> Iterator:
        # Use Spark's connection factory to get the same JDBC driver and credentials as Spark.
        jvm = self.spark._jvm
        options = jvm.PythonUtils.toScalaMap({**self._options, "dbtable": "unused"})
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            options
        )
        connection = self._dialect.createConnectionFactory(jdbc_options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
