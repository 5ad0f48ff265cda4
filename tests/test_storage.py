from pathlib import Path
from urllib.parse import urlparse

import pytest

from tableferry.storage import ScratchSpace
from tests.helpers import assert_rows


def is_materialized(table):
    return all(Path(urlparse(file).path).exists() for file in table.frame.inputFiles())


def test_cleanup_on_discard_or_failure_deletes_scratch_tables_but_keeps_results(spark):
    with pytest.raises(ZeroDivisionError), ScratchSpace(spark) as scratch:
        first = scratch.pin(spark.range(3))
        second = scratch.pin(spark.range(2))
        result = scratch.result(first.frame.distinct())
        scratch.discard(first, result)
        assert [is_materialized(table) for table in (first, second, result)] == [
            False,
            True,
            True,
        ]
        raise ZeroDivisionError
    assert not is_materialized(second)
    assert_rows(result.frame, zip(range(3)))
