import json
from decimal import Decimal

import pytest

from tableferry import cli
from tests.helpers import LANDED_AT, POLLS_SCHEMA, assert_rows, frame


@pytest.fixture
def catalog(spark, tmp_path):
    """Export the ``fees`` table to a temporary catalog and return the catalog's CLI arguments."""
    source_df = frame(
        spark, "paid decimal(4,2), note string", [(Decimal("1.90"), "abc\ndef")]
    )
    source_df.write.parquet(str(tmp_path / "source"))
    catalog_args = ["--catalog-folder", str(tmp_path / "catalog")]
    path_args = [
        "--source",
        str(tmp_path / "source"),
        "--location",
        str(tmp_path / "the files"),
    ]
    assert cli.main(["export", "--table-name", "Fees", *catalog_args, *path_args]) == 0
    return catalog_args


def test_migrates_single_table(catalog, folders, capsys):
    migrate_args = [
        "migrate",
        "--table-name",
        "fees",
        *catalog,
        "--target-folder",
        folders.root,
    ]
    assert cli.main(migrate_args) == 0
    assert "1 rows staged, 1 rows in the target" in capsys.readouterr().out
    assert_rows(folders.table("fees").read(), [(1, "abc\ndef")])
    assert cli.main(migrate_args) == 1
    assert "target_exists" in capsys.readouterr().err
    assert (
        cli.main(
            [*migrate_args, "--mode", "replace", "--max-chars", "2", "--id-columns"]
        )
        == 0
    )
    assert_rows(folders.table("fees").read(), [(Decimal("1.90"), "ab")])


def test_migrate_requires_target(catalog, capsys):
    assert cli.main(["migrate", "--table-name", "fees", *catalog]) == 1
    assert "--target-folder" in capsys.readouterr().err


def test_collects_audits_and_loads_staged_records(spark, catalog, folders, tmp_path):
    (tmp_path / "the files" / "late").mkdir()
    (tmp_path / "the files" / "late" / "more.csv").write_bytes(b"I,x,y\r\n")
    data_args = ["--data-dir", str(tmp_path / "data")]
    assert cli.main(["collect", *catalog, *data_args]) == 0
    staged_df = spark.read.parquet(str(tmp_path / "data" / "staged_records.parquet"))
    assert_rows(
        staged_df.filter("record_text = 'I,x,y'").select("file_name"),
        [("late/more.csv",)],
    )

    losses_path = str(tmp_path / "losses")
    assert (
        cli.main(
            ["run", "audit_conversion_losses", *data_args, "--output", losses_path]
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(losses_path).select(
            "column_name", "filled", "nulled", "rounded"
        ),
        [("paid", 2, 1, 1), ("note", 2, 0, 0)],
    )

    mappings = {
        "rules": [{"rule-type": "selection", "object-locator": {"table-name": "FEES"}}]
    }
    tasks_schema = "task_id bigint, started_at timestamp_ntz, table_mappings string"
    tasks_df = frame(spark, tasks_schema, [(1, LANDED_AT, json.dumps(mappings))])
    tasks_df.write.parquet(str(tmp_path / "data" / "export_tasks.parquet"))
    polls_df = frame(spark, POLLS_SCHEMA, [(1, 1, LANDED_AT, "stopped", 100)])
    polls_df.write.parquet(str(tmp_path / "data" / "task_polls.parquet"))
    (tmp_path / "the files" / "late" / "last.csv").write_text("I,3,z\n")
    assert (
        cli.main(["workflow", *catalog, *data_args, "--target-folder", folders.root])
        == 0
    )
    assert_rows(folders.table("fees").read(), [(1, "abc\ndef"), (None, "y"), (3, "z")])
