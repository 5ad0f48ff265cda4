"""End-to-end tests for single-table and multi-table migrations."""

import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tableferry import (
    LOSSLESS_RULES,
    CatalogEntry,
    CatalogFrames,
    CollectedExports,
    ExportFolders,
    FileStage,
    FolderCatalog,
    MetastoreCatalog,
    RecordStage,
    VerificationFailed,
    export_and_migrate,
    load,
    migrate_all_tables,
    migrate_schema,
    migrate_table,
    run_workflow,
)
from tableferry.operators.batching import assign_batches
from tableferry.operators.catalog import TABLES_SCHEMA
from tableferry.operators.conform import plan_columns
from tableferry.plans.guarded import load_if_readable, load_with_quarantine
from tableferry.sources.catalogs import declared_columns
from tableferry.sources.folder_target import FolderTarget
from tests import samples
from tests.helpers import (
    assert_rows,
    make_catalog_dfs,
    frame,
    refused,
    make_staged_df,
    make_tasks_and_polls,
)

COLUMNS = [("item_id", "decimal(38,10)"), ("op", "string"), ("units", "int")]


@pytest.fixture
def metastore(spark, tmp_path):
    name = f"stage_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/metastore'")
    return name


@pytest.fixture(params=["folder", "metastore"])
def stage(request, spark, tmp_path, metastore):
    if request.param == "folder":
        return FileStage(spark, FolderCatalog(spark, str(tmp_path / "catalog")))
    return FileStage(spark, MetastoreCatalog(spark, metastore))


def test_loads_records_with_any_op_flag_and_field_count(spark, destination):
    files = {
        ("items", "b.csv"): ["", 'I,1.0,"a ""b"",\r\nc",2', "D,2"],
        ("items", "a.csv"): ["U,x," + "y" * 31 + ",many,surplus", "D,2"],
        ("items/", "other.csv"): ["I,9,z,9"],
    }
    target = destination.table("items")
    stage = RecordStage(
        make_staged_df(spark, files), make_catalog_dfs(spark, items=COLUMNS)
    )
    assert migrate_table("items", stage, target).target_rows == 4
    assert_rows(
        target.read(),
        [
            (1, 'a "b",\r\nc', 2),
            (2, None, None),
            (2, None, None),
            (None, "y" * 30, None),
        ],
    )


@pytest.mark.parametrize(
    "name, reason",
    [
        ("a;b", "invalid_name"),
        ("x", "unknown_table"),
        ("items", "too_narrow"),
        ("fx", "bad_type"),
    ],
)
def test_rejected_migration_does_not_create_target(spark, folders, name, reason):
    staged_df = make_staged_df(
        spark, {("items", "b"): ["", "1,a,2"], ("items", "a"): ["I,1,a,2"]}
    )
    stage = RecordStage(
        staged_df, make_catalog_dfs(spark, items=COLUMNS, fx=[("rate", "decimal")])
    )
    with refused(reason):
        migrate_table(name, stage, folders.table("t"))
    assert not folders.table("t").exists()


def test_loads_records_with_unescaped_quotes_or_extra_fields(spark, folders):
    staged_df = make_staged_df(
        spark, {("items", "f"): ['I,1,5" disk,2', "I,2,b,3" + ",x" * 30_000]}
    )
    stage = RecordStage(staged_df, make_catalog_dfs(spark, items=COLUMNS))
    migrate_table("items", stage, folders.table("items"))
    assert_rows(folders.table("items").read(), [(1, '5" disk', 2), (2, "b", 3)])


def test_records_merged_by_csv_reader_fail_verification(spark, folders):
    # Synthetic input with an unclosed quote.
    staged_df = make_staged_df(
        spark, {("items", "f"): ["I,1,a,1", 'I,2,"b,2', "I,3,c,3", "I,4,d,4"]}
    )
    stage = RecordStage(staged_df.coalesce(1), make_catalog_dfs(spark, items=COLUMNS))
    with pytest.raises(VerificationFailed, match="expected 4 rows, found 2"):
        migrate_table("items", stage, folders.table("items"))


def test_catalog_entry_without_records_creates_empty_target(spark, folders):
    stage = RecordStage(
        make_staged_df(spark, {}), make_catalog_dfs(spark, items=COLUMNS)
    )
    assert migrate_table("items", stage, folders.table("items")).target_rows == 0


def test_preserves_arbitrary_column_names(spark, folders):
    names = [
        "a.b",
        "a`b",
        'q"r',
        "",
        " ",
        "x\ny",
        "*",
        "${x}",
        "count(*)",
        "_c0",
        "record_text",
    ]
    staged_df = make_staged_df(spark, {("t", "f"): ["I,1,2,3,x,5,6,7,8,9,10,11"]})
    catalog = make_catalog_dfs(spark, t=[(name, "int") for name in names])
    assert_rows(
        migrate_all_tables(staged_df, catalog, folders), [("t", "loaded", 1, 1, 1)]
    )
    assert folders.table("t").read().columns == names


def test_migrates_wide_table(spark, folders):
    types = ["int", "decimal(9,2)", "timestamp", "string", "boolean"]
    columns = [(f"c{n}", types[n % 5]) for n in range(600)]
    staged_df = make_staged_df(spark, {("wide", "f"): ["I" + ",7,1.5,2024,a,y" * 120]})
    report_df = migrate_all_tables(
        staged_df, make_catalog_dfs(spark, wide=columns), folders
    )
    assert_rows(report_df, [("wide", "loaded", 1, 1, 0)])
    row = (7, Decimal("1.50"), datetime(2024, 1, 1), "a", True) * 120
    assert_rows(folders.table("wide").read(), [row])


@pytest.mark.parametrize("in_blocks", [False, True])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_migrates_externally_registered_export(
    spark, tmp_path, metastore, folders, in_blocks, line_end
):
    (tmp_path / "files").mkdir()
    lines = ["", 'I,8.0,,5"', 'I,7.0,"two\nlines",1.005' + ",surplus" * 30_000, ""]
    (tmp_path / "files" / "LOAD1.csv").write_bytes(line_end.join(lines).encode())
    spark.sql(
        f"CREATE TABLE {metastore}.fees (Op string, fee_id decimal(38,10), note varchar(12), "
        f"fee decimal(4,2)) USING csv LOCATION '{tmp_path}/files'"
    )
    stage = FileStage(spark, MetastoreCatalog(spark, metastore), in_blocks)
    assert stage.catalog.lookup("FEES").columns[1] == ("note", "varchar(12)")
    migrate_table("FEES", stage, folders.table("fees"))
    assert_rows(
        folders.table("fees").read(),
        [(7, "two\nlines", Decimal("1.01")), (8, None, None)],
    )


def test_rejects_export_without_op_flags(spark, stage, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "LOAD1.csv").write_text("1,a,2\n")
    stage.catalog.register(
        CatalogEntry("t", str(tmp_path / "files"), declared_columns(COLUMNS))
    )
    assert stage.catalog.names() == ["t"]
    with refused("too_narrow"):
        stage.read_table("t")


def test_catalogs_reject_bad_names_and_duplicate_exports(spark, stage, tmp_path):
    stage.export_table(spark.range(2).toDF("op"), "t", str(tmp_path / "one"))
    assert_rows(stage.read_table("T").text, [("0",), ("1",)])
    with refused("entry_exists"):
        stage.export_table(spark.range(2), "t", str(tmp_path / "two"))
    assert not (tmp_path / "two").exists()
    with refused("unknown_table"):
        stage.read_table("u")
    with refused("invalid_name"):
        stage.read_table("t; --")


def test_missing_staged_file_fails_verification(spark, stage, tmp_path, folders):
    stage.export_table(spark.range(4, numPartitions=2), "t", str(tmp_path / "files"))
    next((tmp_path / "files").glob("*.csv")).unlink()
    with pytest.raises(VerificationFailed, match="expected 4 rows, found 2"):
        migrate_table("t", stage, folders.table("t"))


def test_lossless_migration(spark, stage, tmp_path, folders):
    schema = (
        "width_id decimal(28,10), label string, tiny tinyint, gain float, drift double, day date, "
        "seen timestamp_ntz, bytes binary, tags array<string>, sizes map<string,double>, "
        "site struct<`the town`:string,since:timestamp_ntz>"
    )
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    # This value is serialized as 7.038531E-26, which rounds to the adjacent float if parsed via double.
    gain = 7.038530691851209e-26
    rows = [
        (
            Decimal("9E-10"),
            "\\N",
            -128,
            gain,
            5e-324,
            date(1, 1, 1),
            dst_gap_ts,
            b"",
            [],
            [],
        )
        + ({"the town": None, "since": None},),
        (
            Decimal("-1"),
            "",
            1,
            float("nan"),
            float("-inf"),
            date(9999, 12, 31),
            None,
            b"\0\n",
        )
        + (
            [None, "", '\\"\r\n📦'],
            [("a", float("inf"))],
            {"the town": "", "since": dst_gap_ts},
        ),
        *(
            (None, text, *[None] * 9)
            for text in [None, "NULL", *samples.random_texts(200)]
        ),
    ]
    source_df = frame(spark, schema, rows)
    target = folders.table("devices")
    export_and_migrate(
        source_df, stage, str(tmp_path / "files"), target, LOSSLESS_RULES
    )
    assert target.read().dtypes == source_df.dtypes
    assert_rows(target.read(), rows)


def test_exported_decimals_parse_as_integer_ids(spark, stage, tmp_path, folders):
    source_df = frame(
        spark, "item_id decimal(38,10)", zip(map(Decimal, ["0", "1E-9", "-7.5"]))
    )
    export_and_migrate(
        source_df, stage, str(tmp_path / "files"), folders.table("items")
    )
    assert_rows(folders.table("items").read(), [(0,), (0,), (-7,)])


def test_migrates_all_tables_in_schema(spark, stage, tmp_path, folders):
    notes = [
        ("", 1.0),
        ("x" * 31, 1.0),
        ("x" * 31, 1.0),
        ("x" * 30, float("nan")),
        (None, None),
    ]
    sources = {
        "Notes": frame(spark, "text string, n double", notes),
        "nothing": spark.range(0),
    }
    report_df = migrate_schema(spark, sources, stage, str(tmp_path / "files"), folders)
    assert_rows(report_df, [("notes", 5, 5, 3), ("nothing", 0, 0, 0)])


def test_quarantines_invalid_records(spark, destination):
    records = ["D,1.9," + "y" * 31 + ",", "I,x,a,y", "I,1,a,y", "I,x,a", "I,1,a,2,"]
    target = destination.table("items")
    quarantine = destination.table("rejects")
    staged_df = make_staged_df(spark, {("items", "f"): records})
    status_df = load_with_quarantine(
        staged_df, plan_columns(COLUMNS), target, quarantine
    )
    expected = [
        (0, "f", "loaded", None),
        (1, "f", "unreadable", "item_id,units"),
        (2, "f", "unreadable", "units"),
        (3, "f", "wrong_width", None),
        (4, "f", "wrong_width", None),
    ]
    assert_rows(status_df, expected)
    assert_rows(target.read(), [(1, "y" * 30, None)])
    assert_rows(quarantine.read(), [(*row, records[row[0]]) for row in expected[1:]])


def test_strict_load_is_all_or_nothing(spark, folders):
    plans = plan_columns([("units", "int")])
    target = folders.table("t")
    raw_df = frame(
        spark, "record_id bigint, units string", [(1, "1.5"), (2, None), (3, "")]
    )
    assert_rows(load_if_readable(raw_df, plans, target), [(3, "units", "")])
    assert not target.exists()
    assert_rows(load_if_readable(raw_df.filter("record_id < 3"), plans, target), [])
    assert_rows(target.read(), [(1, 1), (2, None)])


@pytest.fixture
def many_tables(spark):
    files = {
        ("good", "f"): ["I,1,a,x", "", "I,2"],
        ("padded", "f"): ["I,ab   ,", "I,ab" + " " * 28 + "c," + "x" * 99],
        ("narrow", "f"): ["1,a,2", "I,1,a,2"],
        ("long", "f"): ["I,ab", "I, ab"],
        ("bad", "f"): ["I,1"],
        ("blank", "f"): [""],
        ("stray", "f"): ["I,1"],
    }
    catalog = make_catalog_dfs(
        spark,
        good=COLUMNS,
        padded=[("code", "char(2)"), ("note", "varchar(30)")],
        narrow=COLUMNS,
        long=[("code", "char(2)")],
        bad=[("rate", "decimal")],
        blank=COLUMNS,
        twin=COLUMNS[:1],
    )
    shared_location_df = frame(
        spark, TABLES_SCHEMA, [("twin", None, "good"), ("a$b", None, "good")]
    )
    tables_df = catalog.tables.filter("table_name <> 'twin'").union(shared_location_df)
    return make_staged_df(spark, files), CatalogFrames(tables_df, catalog.columns)


def test_migrates_multiple_tables_to_database(many_tables, database):
    report_df = migrate_all_tables(*many_tables, database).filter("status = 'loaded'")
    assert_rows(
        report_df.drop("status"),
        [("good", 2, 2, 3), ("twin", 2, 2, 0), ("padded", 2, 2, 1)],
    )
    assert sorted(database.table_names()) == ["good", "padded", "twin"]


def test_rejected_tables_do_not_block_other_tables(many_tables, folders, either_join):
    assert_rows(
        migrate_all_tables(*many_tables, folders),
        [
            ("good", "loaded", 2, 2, 3),
            ("twin", "loaded", 2, 2, 0),
            ("padded", "loaded", 2, 2, 1),
            ("a$b", "invalid_name", 2, None, None),
            ("narrow", "too_narrow", 2, None, None),
            ("long", "too_long", 2, None, None),
            ("bad", "bad_type", 1, None, None),
        ],
    )
    output_names = {path.name for path in Path(folders.root).iterdir()}
    assert output_names == {"good", "padded", "twin", "load-ledger"}


def test_failed_load_leaves_no_target_and_is_retried(many_tables, folders, monkeypatch):
    original_append = FolderTarget.append

    def append_with_row_loss(self, rows):
        return original_append(self, rows.limit(1) if self.name == "good" else rows)

    def run_migration():
        report_df = migrate_all_tables(*many_tables, folders).select(
            "table_name", "status"
        )
        return report_df.filter("table_name IN ('good', 'twin')")

    with monkeypatch.context() as patch:
        patch.setattr(FolderTarget, "append", append_with_row_loss)
        assert_rows(run_migration(), [("good", "load_failed"), ("twin", "loaded")])
    assert_rows(run_migration(), [("good", "loaded"), ("twin", "target_exists")])


def test_workflow_loads_each_table_once(spark, many_tables, folders):
    # Each case is (selected name, final status, poll minute, expected name, expected outcome).
    cases = [
        ("good", "stopped", 9, "good", "target_exists"),
        ("GOOD", "stopped", 5, "GOOD", "loaded"),
        ("good", "stopped", 5, "good", "target_exists"),
        ("padded", "failed", 1, None, "failed"),
        ("twin", "running", 1, None, "waiting"),
        ("", "stopped", 1, None, "no_name"),
        ("%", "stopped", 1, "%", "invalid_name"),
        ("stray", "stopped", 1, "stray", "unknown_table"),
        ("blank", "stopped", 1, "blank", "no_data"),
        ("narrow", "stopped", 1, "narrow", "too_narrow"),
    ]
    expected = [
        (n, *case[3:], 2 if "loaded" in case else None) for n, case in enumerate(cases)
    ]
    staged_df, catalog = many_tables
    inputs = (*make_tasks_and_polls(spark, cases), CollectedExports(staged_df), catalog)
    assert_rows(run_workflow(*inputs, folders), expected)
    assert folders.table_names() == ["good"]
    files = sorted(Path(folders.root).rglob("*"))
    assert_rows(run_workflow(*inputs, folders), expected)
    assert sorted(Path(folders.root).rglob("*")) == files


def test_workflow_reads_current_files_and_recovers_partial_loads(
    spark, tmp_path, destination, monkeypatch
):
    names = ["late", "foreign", "cut", "absent"]
    catalog = make_catalog_dfs(spark, **dict.fromkeys(names, COLUMNS))
    location_col = F.concat(F.lit(f"{tmp_path}/the "), "location", F.lit("/"))
    catalog = CatalogFrames(
        catalog.tables.withColumn("location", location_col), catalog.columns
    )

    def write_export_file(name, file_name, text):
        (tmp_path / f"the {name}").mkdir(exist_ok=True)
        (tmp_path / f"the {name}" / file_name).write_text(text)

    def run_with_status(status):
        inputs = make_tasks_and_polls(spark, [(name, status, 1) for name in names])
        return run_workflow(*inputs, ExportFolders(), catalog, destination).drop(
            "task_id"
        )

    def append_one_row_then_fail(target, rows):
        target.append_batches(assign_batches(rows.limit(1)))
        raise ConnectionError("the machine is gone")

    write_export_file("late", "1.csv", "I,1,a,1\n")
    assert_rows(run_with_status("running"), [(None, "waiting", None)] * 4)
    write_export_file("late", "2.csv", 'I,2,"b\nc",2\r\n')
    write_export_file("foreign", "1.csv", "I,1,a,1\n")
    write_export_file("cut", "1.csv", 'I,1,a,1\nI,2,"made up to end too ear')
    load(spark.range(3), destination.table("foreign"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            type(destination.table("late")), "append", append_one_row_then_fail
        )
        run_with_status("stopped")
    assert destination.table("late").count() == 1
    outcomes = [
        ("loaded", 2),
        ("target_exists", None),
        ("unclosed_quote", None),
        ("no_data", None),
    ]
    assert_rows(
        run_with_status("stopped"),
        [(name, *outcome) for name, outcome in zip(names, outcomes)],
    )
    assert_rows(destination.table("late").read(), [(1, "a", 1), (2, "b\nc", 2)])
    assert destination.table("foreign").count() == 3
