import random
from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableferry import CsvFormat
from tableferry.functions.fields import split_raw_fields, unquote
from tableferry.plans.restage import write_and_scan_csv, restage_evenly
from tableferry.session import settings
from tableferry.sources import csv_files
from tableferry.sources.large_files import collect_records, read_first_record
from tests import models, samples
from tests.helpers import assert_rows, frame, refused, collect_rows, make_staged_df

STRAY_QUOTES = ['I,1,5" disk', 'I, "padded,x', 'I,a""b,"c\nd",e"', 'I,x","\n"']


def edge_case_records(count, seed=1):
    rng = random.Random(seed)
    texts = samples.random_texts(500, seed)
    records = (
        models.format_csv_record(
            rng.choices(texts, k=rng.randint(1, 4)), rng.random() < 0.2
        )
        for _ in range(count)
    )
    mixed = (
        rng.choice(STRAY_QUOTES) if rng.random() < 0.1 else record for record in records
    )
    return ['I,"first\r\nbreak"', '""', ",", "   ", "#x", *filter(None, mixed)]


def write_lines(path, lines, line_end="\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())


def test_field_splitting_matches_csv_module(spark):
    records = [
        *edge_case_records(3000),
        models.format_csv_record(["I", 'a"\n,' * 20_000, "z"]),
    ]
    records_df = frame(spark, "text string", zip(records)).repartition(2)
    fields_df = records_df.select(F.transform(split_raw_fields(F.col("text")), unquote))
    assert_rows(fields_df, [(models.fields(record),) for record in records])


@pytest.mark.parametrize("in_blocks", [False, True])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_fields_matches_csv_module(spark, tmp_path, line_end, in_blocks):
    records = edge_case_records(2000)
    write_lines(tmp_path / "a.csv", ["", *records[:900], "", ""], line_end)
    write_lines(tmp_path / "more" / "b.csv", records[900:], line_end)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        fields_df = csv_files.read_fields(
            spark, str(tmp_path), 3, CsvFormat(line_end), in_blocks
        )
        assert_rows(
            fields_df, [(models.fields(record) + [None] * 2)[:3] for record in records]
        )


def test_collect_records_preserves_order_across_blocks(spark, tmp_path):
    multi_block_record = models.format_csv_record(["I", 'line\n"line"\n\n' * 200])
    files = {
        "a b+%.csv": [multi_block_record, "", *edge_case_records(300)],
        "c.csv": ["I,1", "I,1"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "97"}):
        staged_rows = (
            collect_records(spark, str(tmp_path)).orderBy("record_id").collect()
        )
    assert {row.location for row in staged_rows} == {f"file:{tmp_path}/"}
    for name, lines in files.items():
        assert [
            row.record_text for row in staged_rows if row.file_name == name
        ] == lines


@pytest.mark.parametrize("in_blocks", [False, True])
def test_third_party_record_parsing_matches_csv_module(
    spark, tmp_path, data_root, in_blocks
):
    arrow_table = pq.read_table(data_root / "sf0.01" / "supplement_records.parquet")
    records = arrow_table["record_text"].to_pylist()
    write_lines(tmp_path / "all.csv", records)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        fields_df = csv_files.read_fields(spark, str(tmp_path), 14, in_blocks=in_blocks)
        assert_rows(
            fields_df,
            [
                (models.fields(record) + [None] * 14)[:14]
                for record in records
                if record
            ],
        )


def test_block_reader_rejects_text_after_closing_quote(spark, tmp_path):
    # Synthetic example of a malformed export.
    lines = ['I,"a,\nb"c"d,e', "I,2"]
    write_lines(tmp_path / "odd.csv", lines)
    assert_rows(collect_records(spark, str(tmp_path)).select("record_text"), zip(lines))
    with refused("malformed_quote"):
        csv_files.read_fields(spark, str(tmp_path), 3, in_blocks=True)


def test_rejects_file_with_unclosed_quote(spark, tmp_path):
    # Synthetic example of a truncated export.
    write_lines(tmp_path / "cut.csv", ["I,1", 'I,"never', "closed"])
    with refused("unclosed_quote"):
        collect_records(spark, str(tmp_path))


@pytest.mark.parametrize("keeps_empty", [False, True])
def test_round_trip_preserves_strings(spark, tmp_path, keeps_empty):
    texts = [None, "", "\\", "\\\\", '""', *samples.random_texts(5000)]
    folder = str(tmp_path / "out")
    csv_format = CsvFormat(keeps_empty=keeps_empty)
    df = frame(spark, "n int, text string", enumerate(texts))
    assert csv_files.write_full_load(df, folder, csv_format, rows_per_file=100) == len(
        texts
    )
    expected_texts = texts if keeps_empty else [text or None for text in texts]
    expected = [("I", str(n), text) for n, text in enumerate(expected_texts)]
    assert_rows(csv_files.read_fields(spark, folder, 3, csv_format), expected)


def test_serializes_typed_values_to_csv(spark, tmp_path):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30)
    df = frame(
        spark,
        "a decimal(9,2), b boolean, c date, d timestamp_ntz, e timestamp, f binary, g array<int>",
        [
            (
                Decimal("-0.50"),
                True,
                date(987, 1, 2),
                dst_gap_timestamp,
                dst_gap_timestamp.replace(tzinfo=timezone.utc),
                b"\x00\xff",
                [1, None],
            )
        ],
    )
    csv_files.write_full_load(df, str(tmp_path / "out"))
    assert "".join(path.read_text() for path in (tmp_path / "out").glob("*.csv")) == (
        "I,-0.50,true,0987-01-02,2024-03-10 02:30:00.000000,2024-03-10 02:30:00.000000,"
        '00FF,"[1,null]"\n'
    )


def test_counts_fields_in_first_non_empty_record(spark, tmp_path):
    assert read_first_record(spark, str(tmp_path)) is None
    write_lines(tmp_path / "0.csv", [])
    write_lines(tmp_path / "1.csv", ["", ""])
    write_lines(tmp_path / "2 [x].csv", ["", 'I,"a,\nb",5" disk', "I"])
    write_lines(tmp_path / "3.csv", ["I,1,2,3,4"] * 100)
    assert csv_files.record_width(read_first_record(spark, str(tmp_path))) == 3


@pytest.mark.parametrize("widest", [63, 64, 30_000])
def test_write_and_scan_csv_returns_parsed_fields(spark, tmp_path, widest):
    files = {
        ("", "wide"): ["I" + ",x" * widest],
        ("a/=%é\n", ""): ["", *edge_case_records(200)],
        ("a/", "_" + "x" * 300): ["I,1,,", "I,1,,"],
        ("a/", "blank"): [""],
    }
    expected = []
    for file_key, lines in files.items():
        for fields in map(models.fields, filter(None, lines)):
            while fields and fields[-1] is None:
                fields.pop()
            expected.append((*file_key, fields))
    assert_rows(
        write_and_scan_csv(make_staged_df(spark, files), str(tmp_path / "out")),
        expected,
    )


@pytest.mark.parametrize("widest", [5, 30_000])
def test_restaging_minimizes_file_count(spark, tmp_path, either_join, widest):
    content = {
        "large": edge_case_records(230),
        "exact": ["I,1"] * 50,
        "small": [","],
        "blank": [],
    }
    content["wide"] = ["I" + ",x" * widest]
    files = {(location, "f"): ["", *records] for location, records in content.items()}
    report_df = restage_evenly(
        make_staged_df(spark, files).repartition(5), str(tmp_path / "out"), 25
    )
    expected = []
    for location, records in content.items():
        values = [
            value for record in records for value in models.fields(record) if value
        ]
        metrics = (
            len(records),
            len(values),
            sum(map(len, values)),
            min(len(records), 25),
        )
        expected += [(location, -(-len(records) // 25), *metrics)] if records else []
    assert_rows(report_df.drop("folder"), expected)
    for location, folder in collect_rows(report_df.select("location", "folder")):
        assert_rows(
            collect_records(spark, folder).select("record_text"), zip(content[location])
        )
