import pytest
from pyspark.sql import functions as F

from tableferry import ResumableLoad, VerificationFailed, load
from tableferry.operators.batching import BATCH_COLUMN
from tests.helpers import assert_rows, refused

ROWS = [(n, "same") for n in range(40)]


@pytest.fixture
def new_run(spark, destination, tmp_path):
    """Return a factory for loads that partition the input differently and share only storage."""
    partition_counts = iter(range(1, 99))

    def make_load(**options):
        df = spark.range(40, numPartitions=next(partition_counts)).withColumn(
            "text", F.lit("same")
        )
        checkpoint_dir = str(tmp_path / "progress")
        return ResumableLoad(
            df, "id", destination.table("t"), checkpoint_dir, **options
        )

    return make_load


@pytest.mark.parametrize("stop_after", [0, 3])
def test_resume_writes_only_missing_batches(
    new_run, destination, stop_after, monkeypatch
):
    batch_counts = []
    target_class = type(destination.table("t"))
    original_append_batches = target_class.append_batches

    def spy_append_batches(self, batches):
        batch_counts.extend(batches.rows.groupBy(BATCH_COLUMN).count().collect())
        return original_append_batches(self, batches)

    monkeypatch.setattr(target_class, "append_batches", spy_append_batches)
    assert new_run().run(max_batches=stop_after) == stop_after
    assert new_run().run() == len(batch_counts) - stop_after
    assert new_run().run() == 0
    assert (
        len(dict(batch_counts)) == len(batch_counts)
        and max(dict(batch_counts).values()) <= 10
    )
    assert_rows(destination.table("t").read(), ROWS)


def test_crash_between_commit_and_checkpoint_adds_no_duplicates(
    new_run, destination, monkeypatch
):
    def fail_checkpoint(batch_sizes):
        raise ConnectionError("the machine is gone")

    first_run = new_run(wave_batches=3)
    monkeypatch.setattr(first_run, "_record", fail_checkpoint)
    with pytest.raises(ConnectionError):
        first_run.run()
    assert 0 < destination.table("t").count() < 40
    new_run(wave_batches=3).run()
    assert_rows(destination.table("t").read(), ROWS)


def test_rejects_target_with_rows_from_another_load(spark, folders, tmp_path):
    target = folders.table("t")
    ResumableLoad(spark.range(40), "id", target, str(tmp_path / "a")).run(max_batches=1)
    load(spark.range(100, 101), target, "append")
    with pytest.raises(VerificationFailed):
        ResumableLoad(spark.range(40), "id", target, str(tmp_path / "a")).run()
    with refused("target_exists"):
        ResumableLoad(spark.range(40), "id", target, str(tmp_path / "b")).run()


def test_empty_input_writes_no_batches(spark, folders, tmp_path):
    assert (
        ResumableLoad(
            spark.range(0), "id", folders.table("t"), str(tmp_path / "a")
        ).run()
        == 0
    )
    assert folders.table("t").count() == 0


def test_rejects_heavily_duplicated_key(spark, folders, tmp_path):
    df = spark.range(11).select(F.lit(1).alias("id"))
    with refused("duplicate_key"):
        ResumableLoad(df, "id", folders.table("t"), str(tmp_path / "a")).run()
