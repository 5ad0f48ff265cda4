"""Read and write target database tables over JDBC."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tableferry.errors import VerificationFailed
from tableferry.functions.names import double_quoted
from tableferry.operators.batching import (
    BATCH_COLUMN,
    BATCH_ROWS,
    WAVE_BATCHES,
    Batches,
    assign_batches,
)
from tableferry.operators.changes import REMOVED
from tableferry.operators.key_ranges import build_range_predicates
from tableferry.session import run_concurrently
from tableferry.sources.dialects import Derby, Dialect, Postgres
from tableferry.sources.jdbc import (
    ISOLATION_LEVEL,
    Connection,
    KeyMerger,
    get_sql_state,
)
from tableferry.sources.ledger import LoadLedger
from tableferry.sources.target import Target
from tableferry.storage import MetadataFileStore, is_local_mode, get_shared_root

SETTINGS_PREFIX = "spark.tableferry.target"

_SAMPLED_KEYS_PER_RANGE = 100
_MAX_WRITE_ATTEMPTS = 4
_ROW_TOKEN = "_row_token"
_CHUNK_COLUMN = "_portion_no"
_QUOTED_BATCH = double_quoted(BATCH_COLUMN)

# Moves one staged batch to the target, given the FROM and WHERE clauses that select it as ``s``.
_MoveCallback = Callable[[Connection, str], None]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """Target database settings, shared by all connections, including those used for DDL.

    properties: JDBC connection properties, such as ``user``, merged over the dialect's defaults.
    password: callback invoked for every connection and every wave of batches, so it can supply
        short-lived tokens. The password is never stored or logged.
    wave_batches: maximum batches per Spark job (a wave), which also caps the job's connections.
    exactly_once: by default, executors write directly to the target. A task that fails after
        committing but before reporting success duplicates its batch on retry, and the load fails
        verification. If true, batches go through a staging table to detect these duplicates,
        which doubles the work for the database.
    connections: number of connections used to move batches from a staging table or read a table.
    table_prefix: prefix added to every target table name.
    state_folder: durable shared folder for the load ledger and delivery markers. Defaults to a
        folder under ``spark.checkpoint.dir``, alongside the per-application folders.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    password: Callable[[], str] | None = field(default=None, repr=False)
    dialect: Dialect = field(default_factory=Postgres)
    batch_rows: int = BATCH_ROWS
    wave_batches: int = WAVE_BATCHES
    exactly_once: bool = False
    connections: int = 16
    tables_at_once: int = 4
    rows_per_read_task: int = 1_000_000
    table_prefix: str = ""
    state_folder: str | None = None

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Build a Database from ``spark.tableferry.target.*``, or return None if ``url`` is unset.

        Reads ``url``, ``user`` and ``passwordFile``. The password file is reread for every
        connection, so a short-lived token can be rotated by overwriting the file.
        """
        url, user, password_file = (
            spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None)
            for name in ("url", "user", "passwordFile")
        )
        if url is None:
            return None

        def read_password() -> str:
            return MetadataFileStore(spark, password_file).read(password_file).strip()

        properties = {"user": user} if user else {}
        return cls(spark, url, properties, read_password if password_file else None)

    @classmethod
    @contextmanager
    def embedded(cls, spark: SparkSession, **settings) -> Iterator[Database]:
        """Create an in-memory Derby database in the driver JVM and drop it on exit.

        No server is started and no port is opened. Operations run serially because Derby's DDL
        deadlocks with concurrent statements.
        """
        if not is_local_mode(spark):
            raise ValueError(
                "executors in other processes cannot see an embedded database"
            )
        url = f"jdbc:derby:memory:ferry_{uuid.uuid4().hex}"
        cls(spark, f"{url};create=true", dialect=Derby()).execute()
        try:
            yield cls(
                spark, url, dialect=Derby(), connections=1, tables_at_once=1, **settings
            )
        finally:
            # Derby raises an exception even when the drop succeeds.
            with suppress(Py4JJavaError):
                cls(spark, f"{url};drop=true", dialect=Derby()).execute()

    def table(self, name: str, schema: StructType | None = None) -> DatabaseTarget:
        """Return a target. Pass ``schema`` to read an existing table with its original types."""
        return DatabaseTarget(self, name, schema)

    def table_names(self) -> list[str]:
        rows = self.query(self.dialect.list_tables()).collect()
        prefix = self.table_prefix
        return [
            name.removeprefix(prefix) for (name,) in rows if name.startswith(prefix)
        ]

    def ledger(self) -> LoadLedger:
        return LoadLedger(self.spark, self.state_path("load-ledger"))

    def state_path(self, name: str) -> str:
        """Return a path under ``state_folder`` that is stable across Spark applications."""
        database_id = (
            f"{self.url} {self.dialect.table(self.table_prefix + 'x')}".encode()
        )
        subfolder = (
            f"tableferry/database-{hashlib.sha256(database_id).hexdigest()[:32]}"
        )
        return f"{self.state_folder or f'{get_shared_root(self.spark)}/{subfolder}'}/{name}"

    def connection_properties(self) -> dict[str, str]:
        credentials = {"password": self.password()} if self.password else {}
        return {**self.dialect.connection_properties, **self.properties, **credentials}

    def options(self) -> dict[str, str]:
        """Return options for Spark's JDBC reader and writer, with fresh credentials."""
        return {
            "url": self.url,
            "driver": self.dialect.jdbc_class,
            "isolationLevel": ISOLATION_LEVEL,
            "batchsize": str(self.batch_rows),
            "fetchsize": str(self.batch_rows),
            "preferTimestampNTZ": "true",
            **self.dialect.spark_options,
            **self.connection_properties(),
        }

    def reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self.options())

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database. Intended for small result sets."""
        return self.reader().option("query", sql).load()

    def execute(self, *statements: str) -> None:
        """Run statements in a single transaction on a dedicated connection."""
        with self.connect() as connection:
            connection.execute(*statements)

    def connect(self) -> closing[Connection]:
        properties = self.connection_properties()
        return closing(
            Connection(self.spark, self.dialect.jdbc_class, self.url, properties)
        )


class DatabaseTarget(Target):
    def __init__(self, database: Database, name: str, schema: StructType | None = None):
        super().__init__(name, database.batch_rows)
        self._database = database
        self._dialect = database.dialect
        self._table = database.dialect.table(database.table_prefix + name)
        self._schema = schema

    def exists(self) -> bool:
        try:
            self._database.execute(f"SELECT 1 FROM {self._table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if get_sql_state(error) in self._dialect.missing_table_states:
                return False
            raise
        return True

    def create(self, schema: StructType) -> None:
        self.require_absent()
        statement = self._dialect.create_table(
            self._database.table_prefix + self.name, schema
        )
        log.info("%s", statement)
        self._database.execute(statement)
        self._schema = schema.toNullable()

    def drop(self) -> None:
        if self.exists():
            self._database.execute(f"DROP TABLE {self._table}")
        self._schema = None

    def append_batches(self, batches: Batches) -> int:
        self._require_present()
        insert_sql = self._copy_statement(batches.rows)

        def write_wave(wave: Batches) -> int:
            if self._database.exactly_once:
                return self._send_through_transit(
                    wave, lambda conn, from_sql: conn.execute(insert_sql + from_sql)
                )
            self._insert(wave.one_per_task().drop(BATCH_COLUMN), self._table)
            return wave.rows.count()

        return sum(map(write_wave, batches.waves(self._database.wave_batches)))

    def append_once(self, df: DataFrame, delivery_id: str) -> None:
        """Append idempotently by staging the rows, then moving each batch in one transaction."""
        self._require_present()
        name = (
            "delivery_"
            + hashlib.sha256(f"{self.name} {delivery_id}".encode()).hexdigest()[:32]
        )
        marker_path = self._database.state_path(f"deliveries/{name}")
        store = MetadataFileStore(self._database.spark, marker_path)
        staging = replace(self._database, exactly_once=True).table(name)
        if not store.exists(marker_path):
            batches = assign_batches(df, max(self.batch_rows // 2, 1))
            chunked_df = batches.rows.withColumn(_CHUNK_COLUMN, F.col(BATCH_COLUMN))
            staging.drop()
            staging.create(chunked_df.drop(BATCH_COLUMN).schema)
            staging.append_batches(Batches(chunked_df, batches.numbers))
            store.write(marker_path, "")
        if staging.exists():
            insert_sql = self._copy_statement(df)

            def move_batch(connection: Connection, from_sql: str) -> None:
                connection.execute(insert_sql + from_sql, f"DELETE {from_sql}")

            chunk_ids = list(self._sizes(staging._table, _CHUNK_COLUMN))
            self._move_on(staging._table, _CHUNK_COLUMN, chunk_ids, move_batch)
            staging.drop()

    def merge(self, changes: DataFrame, key: Sequence[str]) -> None:
        """Merge changes by transactional delete and insert. Index the key first on large tables."""
        self._require_present()
        if REMOVED not in changes.columns:
            changes = changes.withColumn(REMOVED, F.lit(False))
        insert_sql = self._copy_statement(changes)
        merger = KeyMerger(
            self._table, key, insert_sql, double_quoted(_ROW_TOKEN), self.batch_rows
        )
        batches = assign_batches(changes, max(self.batch_rows // 2, 1))
        for wave in batches.waves(self._database.wave_batches):
            self._send_through_transit(wave, merger.merge)

    def count(self) -> int:
        self._require_present()
        return self._database.query(f"SELECT COUNT(*) AS n FROM {self._table}").first()[
            0
        ]

    def count_with_nulls(self) -> tuple[int, int]:
        """Return the row and null counts, computed in the database to avoid transferring rows."""
        count_args = ["*", *map(double_quoted, self.schema().fieldNames())]
        exprs = ", ".join(
            f"COUNT({arg}) AS n{index}" for index, arg in enumerate(count_args)
        )
        row_count, *non_nulls = self._database.query(
            f"SELECT {exprs} FROM {self._table}"
        ).first()
        return row_count, row_count * len(non_nulls) - sum(non_nulls)

    def schema(self) -> StructType:
        return self._schema or self._unpartitioned().schema

    def sample(self, limit: int) -> DataFrame:
        sql = f"SELECT * FROM {self._table} FETCH FIRST {int(limit)} ROWS ONLY"
        return self._decode(self._database.query(sql))

    def read(self) -> DataFrame:
        """Read the table, using parallel connections if it is large. Each scans the table once.

        Reads are partitioned by a hash of the full row to avoid skew from hot keys. If the
        dialect has no row hash, the first integer column is used instead.
        """
        row_count = self.count()
        df = self._unpartitioned()
        num_tasks = min(
            row_count // self._database.rows_per_read_task + 1,
            self._database.connections,
        )
        int_columns = (
            col.name for col in df.schema if isinstance(col.dataType, IntegralType)
        )
        key_sql = self._dialect.row_hash(df.columns) or next(
            map(double_quoted, int_columns), None
        )
        if num_tasks == 1 or key_sql is None:
            return self._decode(df)
        return self._read_ranges(
            key_sql, self._even_bounds(key_sql, num_tasks, row_count)
        )

    def read_in_ranges(self, key: str, num_ranges: int) -> DataFrame:
        """Read the table partitioned by key range, with one task and connection per range."""
        key_sql = double_quoted(key)
        return self._read_ranges(
            key_sql, self._even_bounds(key_sql, num_ranges, self.count())
        )

    def _even_bounds(self, key_sql: str, num_ranges: int, row_count: int) -> list[int]:
        """Estimate key quantiles from a database-side sample sized only by ``num_ranges``."""
        fraction = min(_SAMPLED_KEYS_PER_RANGE * num_ranges / max(row_count, 1), 1)
        sql = (
            f"SELECT {key_sql} AS k FROM {self._table} WHERE RANDOM() < {fraction:.15f}"
        )
        keys = sorted(
            key for (key,) in self._database.query(sql).collect() if key is not None
        )
        return (
            [keys[(len(keys) - 1) * i // num_ranges] for i in range(1, num_ranges)]
            if keys
            else []
        )

    def _read_ranges(self, key_sql: str, bounds: Sequence[int]) -> DataFrame:
        df = self._database.spark.read.jdbc(
            self._database.url,
            self._table,
            predicates=build_range_predicates(key_sql, bounds),
            properties=self._database.options(),
        )
        return self._decode(df)

    def _copy_statement(self, df: DataFrame) -> str:
        """Build an INSERT ... SELECT for the data columns of ``df``, without the FROM clause."""
        columns = ", ".join(map(double_quoted, df.drop(BATCH_COLUMN, REMOVED).columns))
        return f"INSERT INTO {self._table} ({columns}) SELECT {columns} "

    def _send_through_transit(self, wave: Batches, move: _MoveCallback) -> int:
        """Write a wave to a staging table, then move each batch to the target in a transaction.

        A batch duplicated by a task retry is staged again instead of being moved. Returns the
        row count.
        """
        pending = dict(wave.rows.groupBy(BATCH_COLUMN).count().collect())
        row_count = sum(pending.values())
        for _ in range(_MAX_WRITE_ATTEMPTS):
            if not pending:
                break
            batches = Batches(
                wave.rows.filter(F.col(BATCH_COLUMN).isin(*pending)), wave.numbers
            )
            with self._in_transit(batches) as staging_table:
                sizes = self._sizes(staging_table, BATCH_COLUMN)
                valid_ids = [
                    batch_id
                    for batch_id, size in sizes.items()
                    if size == pending[batch_id]
                ]
                self._move_on(staging_table, BATCH_COLUMN, valid_ids, move)
            for batch_id in valid_ids:
                del pending[batch_id]
        if pending:
            raise VerificationFailed(
                f"{len(pending)} batches never arrived whole at {self.name}"
            )
        return row_count

    @contextmanager
    def _in_transit(self, batches: Batches) -> Iterator[str]:
        """Write the batches to a new staging table, yield its name and drop it on exit.

        The primary key is a portable way to index the table by batch. Its second column is truly
        random, unlike Spark's seeded functions, so a task retry does not violate the constraint.
        """
        token = F.xxhash64(F.java_method(F.lit("java.util.UUID"), F.lit("randomUUID")))
        df = batches.one_per_task().withColumn(_ROW_TOKEN, token)
        name = f"transit_{uuid.uuid4().hex}"
        staging_table = self._dialect.table(name)
        primary_key = f"PRIMARY KEY ({_QUOTED_BATCH}, {double_quoted(_ROW_TOKEN)})"
        self._database.execute(self._dialect.create_table(name, df.schema, primary_key))
        try:
            self._insert(df, staging_table)
            yield staging_table
        finally:
            self._database.execute(f"DROP TABLE {staging_table}")

    def _sizes(self, table: str, column: str) -> dict[int, int]:
        quoted_column = double_quoted(column)
        sql = f"SELECT {quoted_column}, COUNT(*) AS n FROM {table} GROUP BY {quoted_column}"
        return dict(self._database.query(sql).collect())

    def _move_on(
        self, table: str, column: str, batch_ids: list[int], move: _MoveCallback
    ) -> None:
        database = self._database

        def move_batches(worker_id: int) -> None:
            with database.connect() as connection:
                for batch_id in batch_ids[worker_id :: database.connections]:
                    move(
                        connection,
                        f"FROM {table} s WHERE s.{double_quoted(column)} = {batch_id}",
                    )

        worker_ids = range(min(database.connections, len(batch_ids)))
        list(
            run_concurrently(
                database.spark, move_batches, worker_ids, database.connections
            )
        )

    def _insert(self, df: DataFrame, table: str) -> None:
        """Append over JDBC. Spark commits per partition; a failed task's open transaction rolls back."""
        writer = df.select(*map(self._dialect.encode, df.schema)).write.format("jdbc")
        writer.options(dbtable=table, **self._database.options()).mode("append").save()

    def _unpartitioned(self) -> DataFrame:
        self._require_present()
        return self._database.reader().option("dbtable", self._table).load()

    def _decode(self, df: DataFrame) -> DataFrame:
        return (
            df.select(*map(self._dialect.decode, self._schema)) if self._schema else df
        )

    def _require_present(self) -> None:
        if not self.exists():
            raise self._missing()
