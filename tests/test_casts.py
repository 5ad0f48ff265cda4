from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tableferry.functions import casts
from tableferry.session import settings
from tests import models, samples
from tests.helpers import assert_rows, frame

DECIMAL_TYPES = [
    "decimal(5,2)",
    "decimal(12,2)",
    "decimal(1,0)",
    "decimal(38,0)",
    "decimal(38,38)",
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "load_type", [*casts.CONVERSIONS, *DECIMAL_TYPES, *casts.TEXT_TYPES]
)
def test_conversion_matches_python_reference(spark, load_type, ansi):
    texts = samples.ALL_SAMPLES + samples.random_numbers(3000)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = frame(spark, "text string", zip(texts)).repartition(2)
        result = df.select(
            "text", casts.convert(F.col("text"), load_type).alias("value")
        )
        assert_rows(result, [(text, models.convert(text, load_type)) for text in texts])


@pytest.mark.parametrize(
    "load_type, text, expected",
    [
        ("bigint", "9100000000006291.0000000000", 9100000000006291),
        ("bigint", "-12.9", -12),
        ("bigint", ".5", 0),
        ("bigint", "1e3", None),
        ("int", "2147483648", None),
        ("decimal(5,2)", "-1.005", Decimal("-1.01")),
        ("decimal(5,2)", "1e2", Decimal("100.00")),
        ("decimal(5,2)", "999.995", None),
        ("double", "1.5d", 1.5),
        ("double", "-inf", float("-inf")),
        ("boolean", " Y ", True),
        ("boolean", "on", None),
        ("timestamp", "2024", datetime(2024, 1, 1)),
        ("timestamp", "2024-01-02T03:04:05+02:00", datetime(2024, 1, 2, 1, 4, 5)),
        (
            "timestamp",
            "2024-01-02 03:04:05.1234567 +02:00",
            datetime(2024, 1, 2, 1, 4, 5, 123456),
        ),
        (
            "timestamp",
            "2024-07-02 03:04:05 Europe/Paris",
            datetime(2024, 7, 2, 1, 4, 5),
        ),
        ("date", "2022-10-05T23:30:00-05:00", date(2022, 10, 5)),
        ("binary", "abc", None),
    ],
)
def test_conversion_returns_expected_value(spark, load_type, text, expected):
    assert_rows(
        spark.range(1).select(casts.convert(F.lit(text), load_type)), [(expected,)]
    )


def test_long_text_is_fully_parsed(spark):
    zeros = "0" * 200_000
    df = frame(spark, "text string", [(f"{zeros}12",), (f"{zeros}1x",)]).repartition(1)
    text_col = F.col("text")
    result = df.select(casts.to_integer(text_col), F.length(casts.to_bytes(text_col)))
    assert_rows(result, [(12, 100_001), (None, None)])
