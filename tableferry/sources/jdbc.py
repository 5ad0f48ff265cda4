"""SQL that Spark's JDBC writer cannot issue: DDL with arbitrary types, copies and deletes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tableferry.functions.names import double_quoted
from tableferry.operators.changes import REMOVED

# Isolation level for all transactions.
ISOLATION_LEVEL = "REPEATABLE_READ"

# SQLSTATE class for transactions that were rolled back due to a conflict and can be retried.
_CONFLICT_SQLSTATE_CLASS = "40"
_MAX_CONFLICT_ATTEMPTS = 5


def get_sql_state(error: Py4JJavaError) -> str:
    """Return the SQLSTATE of a database error, or an empty string for any other error."""
    cause = error.java_exception
    return (cause.getSQLState() if "getSQLState" in dir(cause) else None) or ""


class Connection:
    """A JDBC connection opened in the Spark driver's JVM. Not thread-safe."""

    def __init__(
        self,
        spark: SparkSession,
        driver_class: str,
        url: str,
        properties: dict[str, str],
    ):
        jvm = spark._jvm
        java_properties = jvm.java.util.Properties()
        java_properties.update(properties)
        self._connection = getattr(jvm, driver_class)().connect(url, java_properties)
        isolation = getattr(jvm.java.sql.Connection, f"TRANSACTION_{ISOLATION_LEVEL}")
        self._connection.setTransactionIsolation(isolation)
        self._connection.setAutoCommit(False)

    def close(self) -> None:
        self._connection.close()

    def execute(self, *statements: str) -> None:
        """Run the statements in a single transaction, retrying on conflicts."""
        for attempts_left in reversed(range(_MAX_CONFLICT_ATTEMPTS)):
            try:
                self._transaction(statements)
                return
            except Py4JJavaError as error:
                if not (
                    attempts_left
                    and get_sql_state(error).startswith(_CONFLICT_SQLSTATE_CLASS)
                ):
                    raise

    def integers(self, query: str) -> list[list[int]]:
        """Fetch all rows of a query with only integer columns. Intended for small result sets."""
        with self._statement() as statement:
            result_set = statement.executeQuery(query)
            rows = []
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append([result_set.getLong(index) for index in column_indexes])
            return rows

    def _transaction(self, statements: Sequence[str]) -> int:
        """Run the statements in a single transaction and return the number of affected rows."""
        affected_rows = 0
        with self._statement() as statement:
            for sql in statements:
                statement.execute(sql)
                affected_rows += max(statement.getUpdateCount(), 0)
        return affected_rows

    @contextmanager
    def _statement(self) -> Iterator:
        try:
            with closing(self._connection.createStatement()) as statement:
                yield statement
            self._connection.commit()
        except BaseException:
            self._connection.rollback()
            raise


class KeyMerger:
    """Merges changes into ``table`` by key, affecting at most ``max_rows`` rows per transaction.

    Changes are passed as FROM and WHERE clauses that alias the source as ``s``. ``copy`` is the
    INSERT prefix for those clauses, and ``id_column`` uniquely identifies each change in a batch.
    """

    def __init__(
        self, table: str, key: Sequence[str], copy: str, id_column: str, max_rows: int
    ):
        self._table = table
        self._copy = copy
        self._token = f"s.{id_column}"
        self._limit = max_rows
        key_pairs = [
            (f"t.{double_quoted(name)}", f"s.{double_quoted(name)}") for name in key
        ]
        equality_match = " AND ".join(
            f"{target} = {source}" for target, source in key_pairs
        )
        # Null-safe matching prevents index use, so the few null keys get a separate statement.
        has_null_key = " OR ".join(f"{target} IS NULL" for target, _ in key_pairs)
        null_safe_match = " AND ".join(
            f"({target} = {source} OR {target} IS NULL AND {source} IS NULL)"
            for target, source in key_pairs
        )
        self._matches = [
            ("1 = 1", equality_match),
            (f"({has_null_key})", null_safe_match),
        ]

    def merge(self, connection: Connection, source_clause: str) -> None:
        """Apply the changes, recursively halving the batch if it would exceed the row limit."""
        target_clauses = [
            f"FROM {self._table} t WHERE {row_filter} AND EXISTS (SELECT 1 {source_clause} AND {key_match})"
            for row_filter, key_match in self._matches
        ]

        def count_matched_rows() -> int:
            return sum(
                connection.integers(f"SELECT COUNT(*) {clause}")[0][0]
                for clause in target_clauses
            )

        stats_query = (
            f"SELECT COUNT(*), MIN({self._token}), MAX({self._token}) {source_clause}"
        )
        (key_count, min_id, max_id), matched_count = (
            connection.integers(stats_query)[0],
            count_matched_rows(),
        )
        if key_count > 1 and key_count + matched_count > self._limit:
            for operator in ("<=", ">"):
                split_predicate = f"{self._token} {operator} {(min_id + max_id) // 2}"
                self.merge(connection, f"{source_clause} AND {split_predicate}")
            return
        # Rows sharing a key have no unique ID, so delete random samples of about 1/4 of the limit.
        while matched_count >= max(self._limit, 2):
            fraction = self._limit / 4 / matched_count
            connection.execute(
                *(
                    f"DELETE {clause} AND RANDOM() < {fraction:.15f}"
                    for clause in target_clauses
                )
            )
            matched_count = count_matched_rows()
        insert_sql = f"{self._copy}{source_clause} AND NOT {double_quoted(REMOVED)}"
        connection.execute(
            *(f"DELETE {clause}" for clause in target_clauses), insert_sql
        )
