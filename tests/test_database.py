"""Tests for behavior specific to JDBC targets. All addresses and credentials are dummy values."""

from dataclasses import replace
from itertools import count

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tableferry import LOSSLESS_RULES, Database, VerificationFailed, load
from tableferry.operators.catalog import build_target_ddl
from tableferry.operators.conform import conform, plan_columns
from tableferry.queries.loads import load_replace_target
from tableferry.sources.database import SETTINGS_PREFIX, DatabaseTarget
from tableferry.sources.dialects import Postgres
from tableferry.sources.jdbc import Connection
from tests.helpers import assert_rows, make_catalog_dfs, frame

URL = "jdbc:postgresql://db.example:5432/postgres"


def list_user_tables(database):
    tables_df = database.query(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    return [name for name, in tables_df.collect()]


@pytest.fixture
def first_task_commits_twice(monkeypatch):
    """Simulate a task that is lost after committing and is then retried."""
    original_insert = DatabaseTarget._insert
    call_counter = count()

    def insert_with_retry(self, df, table):
        original_insert(self, df, table)
        if next(call_counter) == 0:
            original_insert(self, df.filter(F.spark_partition_id() == 0), table)

    monkeypatch.setattr(DatabaseTarget, "_insert", insert_with_retry)


def test_exactly_once_load_deduplicates_retried_batch(
    spark, database, first_task_commits_twice
):
    target = replace(database, exactly_once=True).table("t")
    load(spark.range(35), target)
    assert_rows(target.read(), zip(range(35)))
    assert list_user_tables(database) == ["t"]


def test_direct_write_detects_duplicate_batch(
    spark, database, first_task_commits_twice
):
    with pytest.raises(VerificationFailed, match="expected 35 rows, found 45"):
        load(spark.range(35), database.table("t"))


@pytest.mark.parametrize("exactly_once", [True, False])
def test_write_waves_limit_transaction_size_and_refresh_tokens(
    spark, database, monkeypatch, exactly_once
):
    token_counter, waves = count(), []
    original_insert = DatabaseTarget._insert

    def spy_insert(self, df, table):
        batch_sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        token_before = next(token_counter)
        original_insert(self, df, table)
        waves.append((sorted(batch_sizes), next(token_counter) > token_before + 1))

    monkeypatch.setattr(DatabaseTarget, "_insert", spy_insert)
    database = replace(
        database,
        wave_batches=2,
        exactly_once=exactly_once,
        password=lambda: f"t{next(token_counter)}",
    )
    load(spark.range(45), database.table("t"))
    assert waves == [([10, 10], True), ([10, 10], True), ([5], True)]
    assert_rows(database.table("t").read(), zip(range(45)))


@pytest.fixture
def transactions(monkeypatch):
    """Record the number of rows affected by each driver-side transaction."""
    affected_row_counts = []
    original_transaction = Connection._transaction

    def spy_transaction(connection, statements):
        affected_row_counts.append(original_transaction(connection, statements))

    monkeypatch.setattr(Connection, "_transaction", spy_transaction)
    return affected_row_counts


def test_load_writes_rows_only_from_executors(spark, database, transactions):
    load(spark.range(200), database.table("t"))
    assert len(transactions) < 10 and not any(transactions)


def test_merge_limits_affected_rows_per_transaction(spark, database, transactions):
    target = replace(database, batch_rows=100).table("t")
    existing_rows = [
        *((n % 10, "old") for n in range(300)),
        *[(None, "old"), (0, "old")] * 150,
    ]
    load(
        frame(spark, "key bigint, text string", [*existing_rows, (99, "stays")]), target
    )
    changes = [(key, "new") for key in [None, *range(10)]]
    target.merge(frame(spark, "key bigint, text string", changes), ["key"])
    assert_rows(target.read(), [*changes, (99, "stays")])
    assert max(transactions) <= 100


def test_built_in_loads_use_configured_database(
    spark, database, data_root, monkeypatch
):
    monkeypatch.setattr(
        Database, "from_settings", lambda _: replace(database, batch_rows=9_900)
    )
    counts = [
        load_replace_target(spark, str(data_root / "sf0.001")).count() for _ in range(2)
    ]
    assert counts[0] == counts[1] > 0
    assert [name.endswith("_accounts") for name in list_user_tables(database)] == [
        True,
        True,
    ]


def test_rolls_back_failed_transaction(spark, database):
    load(spark.range(3), database.table("t"))
    with pytest.raises(Py4JJavaError):
        database.execute('DELETE FROM "t"', "NOT A STATEMENT")
    assert database.table("t").count() == 3


def test_retries_on_serialization_conflict(spark, database, monkeypatch):
    conflict = Py4JJavaError(
        "conflict", spark._jvm.java.sql.SQLException("conflict", "40001")
    )
    outcomes = [None, conflict, conflict]

    def fake_transaction(self, statements):
        if outcome := outcomes.pop():
            raise outcome

    with monkeypatch.context() as patch:
        patch.setattr(Connection, "_transaction", fake_transaction)
        database.execute("anything")
    assert outcomes == []


def test_reads_one_partition_per_key_range(spark, database):
    target = database.table("t")
    load(spark.range(64), target)
    partition_sizes_df = (
        target.read_in_ranges("id", 16).groupBy(F.spark_partition_id()).count()
    )
    assert_rows(partition_sizes_df.select("count"), [(4,)] * 16)


def test_large_table_read_balances_partitions_despite_key_skew(spark, database):
    target = replace(
        database, batch_rows=1000, rows_per_read_task=10, connections=4
    ).table("t")
    load(
        spark.range(4000).selectExpr("'text' AS note", "id * id * id * id AS key"),
        target,
    )
    sizes = [
        size
        for _, size in target.read().groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 4 and sum(sizes) == 4000 and max(sizes) < 1600


def test_postgres_connections_use_ssl_and_repeatable_read(spark):
    database = Database(
        spark, URL, {"user": "loader"}, password=lambda: "made-up-token"
    )
    expected = {
        "ssl": "true",
        "sslmode": "require",
        "isolationLevel": "REPEATABLE_READ",
        "batchsize": "9900",
        "user": "loader",
        "password": "made-up-token",
    }
    assert expected.items() <= database.options().items()
    verify_full_db = replace(
        database, properties={"sslmode": "verify-full", "password": "made-up"}
    )
    assert verify_full_db.connection_properties()["sslmode"] == "verify-full"
    assert "made-up" not in repr(verify_full_db)


def test_rereads_password_file_on_each_use(spark, tmp_path):
    assert Database.from_settings(spark) is None
    session = spark.newSession()
    password_file = tmp_path / "token"
    session.conf.set(f"{SETTINGS_PREFIX}.url", URL)
    session.conf.set(f"{SETTINGS_PREFIX}.passwordFile", str(password_file))
    database = Database.from_settings(session)
    for password in ("made-up-1", "made-up-2"):
        password_file.write_text(f"{password}\n")
        assert database.options()["password"] == password


def test_load_ddl_matches_catalog_ddl(spark):
    columns = [
        ("file_id", "decimal(38,10)"),
        ('the "rate"', "float"),
        ("fee", "decimal(4, 2)"),
        ("digest", "binary"),
        ("tags", "array<string>"),
        ("origin", "struct<desk:string>"),
        ("note", "string"),
    ]
    raw_df = spark.range(1).select(*(F.lit("").alias(name) for name, _ in columns))
    ddl = Postgres().create_table(
        "2files", conform(raw_df, plan_columns(columns)).schema
    )
    assert (
        ddl
        == build_target_ddl(make_catalog_dfs(spark, **{"2files": columns})).first().ddl
    )
    assert ddl == (
        'CREATE TABLE public."2files" ("file_id" BIGINT, "the ""rate""" REAL, "fee" NUMERIC(4,2), '
        '"digest" BYTEA, "tags" TEXT[], "origin" JSONB, "note" VARCHAR(255))'
    )


def test_maps_spark_types_to_lossless_postgres_types(spark):
    schema = "paid decimal(5,2), note string, tags array<string>, sizes array<int>, at timestamp_ntz"
    assert Postgres().create_table("t", frame(spark, schema, []).schema) == (
        'CREATE TABLE public.t ("paid" NUMERIC(5,2), "note" TEXT, "tags" TEXT[], "sizes" JSONB, '
        '"at" TIMESTAMP)'
    )


def test_lossless_load_stores_numeric_arrays_as_jsonb(spark):
    plans = plan_columns([("sizes", "array<int>")], LOSSLESS_RULES)
    df = conform(frame(spark, "sizes string", []), plans)
    assert (
        Postgres("app").create_table("t", df.schema)
        == 'CREATE TABLE app.t ("sizes" JSONB)'
    )
