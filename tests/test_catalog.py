import pytest

from tableferry import CatalogFrames
from tableferry.functions.names import require_valid_table_name
from tableferry.functions.type_rules import resolve_types
from tableferry.operators import catalog
from tableferry.operators.catalog import COLUMNS_SCHEMA, TABLES_SCHEMA
from tests.helpers import assert_rows, make_catalog_dfs, frame, refused

TEXT = ("string", "VARCHAR(255)")
SHORT_TEXT_TYPES = ("string", "VARCHAR(30)")
KEY_TYPES = ("bigint", "BIGINT")

# Each case: (declared type, expected types for a regular column, expected types for an ID column).
TYPE_CASES = [
    ("string", TEXT, SHORT_TEXT_TYPES),
    (None, TEXT, SHORT_TEXT_TYPES),
    ("", TEXT, SHORT_TEXT_TYPES),
    ("VARCHAR( 12 )", ("string", "VARCHAR(12)"), ("string", "VARCHAR(12)")),
    ("varchar(007)", ("string", "VARCHAR(007)"), ("string", "VARCHAR(007)")),
    ("varchar", TEXT, SHORT_TEXT_TYPES),
    ("varchar(٣)", TEXT, SHORT_TEXT_TYPES),
    ("char(2)", ("string", "CHAR(2)"), ("string", "CHAR(2)")),
    ("char", ("string", "CHAR(1)"), ("string", "CHAR(1)")),
    ("character", TEXT, SHORT_TEXT_TYPES),
    ("int", ("int", "INTEGER"), KEY_TYPES),
    ("Integer", ("int", "INTEGER"), KEY_TYPES),
    ("int\n", TEXT, SHORT_TEXT_TYPES),
    ("long", KEY_TYPES, KEY_TYPES),
    ("bigint", KEY_TYPES, KEY_TYPES),
    ("small", ("smallint", "SMALLINT"), SHORT_TEXT_TYPES),
    ("tinyint", ("smallint", "SMALLINT"), SHORT_TEXT_TYPES),
    ("float", ("double", "REAL"), SHORT_TEXT_TYPES),
    ("double", ("double", "DOUBLE PRECISION"), SHORT_TEXT_TYPES),
    ("DECIMAL(5, 2)", ("decimal(5,2)", "NUMERIC(5,2)"), KEY_TYPES),
    ("decimal(9)", ("decimal(9,0)", "NUMERIC(9,0)"), KEY_TYPES),
    ("decimal(038,0038)", ("decimal(038,0038)", "NUMERIC(038,0038)"), KEY_TYPES),
    ("decimal", None, KEY_TYPES),
    ("decimal(0)", None, KEY_TYPES),
    ("decimal(39,2)", None, KEY_TYPES),
    ("decimal(4,6)", None, KEY_TYPES),
    ("decimal(10,-2)", None, KEY_TYPES),
    ("decimal(5,99999999999)", None, KEY_TYPES),
    ("numeric", TEXT, KEY_TYPES),
    ("numeric(10,2)", TEXT, SHORT_TEXT_TYPES),
    ("boolean", ("boolean", "BOOLEAN"), SHORT_TEXT_TYPES),
    ("date", ("date", "DATE"), SHORT_TEXT_TYPES),
    ("timestamp(6)", ("timestamp", "TIMESTAMP"), SHORT_TEXT_TYPES),
    ("timestamp with time zone", TEXT, SHORT_TEXT_TYPES),
    ("binary", ("binary", "BYTEA"), SHORT_TEXT_TYPES),
    ("array", ("array<string>", "TEXT[]"), SHORT_TEXT_TYPES),
    ("array<int>", ("array<string>", "TEXT[]"), SHORT_TEXT_TYPES),
    ("array<int", TEXT, SHORT_TEXT_TYPES),
    ("map", ("json", "JSONB"), SHORT_TEXT_TYPES),
    ("struct<a:int,\nb:decimal(5,2)>", ("json", "JSONB"), SHORT_TEXT_TYPES),
    ("interval day to second", TEXT, SHORT_TEXT_TYPES),
]
VALID_NAMES = ["orders", "ORDERS_2", "1st", "x" * 64]
INVALID_NAMES = [
    "",
    "x" * 65,
    "hr.orders",
    "a b",
    "a;b",
    "%",
    "é",
    "٣",
    "orders\n",
    "../up",
]


@pytest.mark.parametrize("declared, plain, identifier", TYPE_CASES)
def test_resolves_types_for_single_column(declared, plain, identifier):
    assert resolve_types(declared, identifier=False) == plain
    assert resolve_types(declared, identifier=True) == identifier


def test_maps_types_for_all_catalog_columns(spark):
    rows, expected = [], []
    for declared, *type_pairs in TYPE_CASES:
        for name, type_pair in zip(("total", "WIDTH"), type_pairs):
            rows.append(("t", len(rows), name, declared))
            expected.append((*rows[-1], *(type_pair or (None, None))))
    assert_rows(
        catalog.map_catalog(frame(spark, COLUMNS_SCHEMA, rows).repartition(2)), expected
    )


def test_business_columns_exclude_only_leading_op_flag(spark):
    rows = [("a", 0, "OP", "string"), ("a", 1, "op", "int"), ("b", 0, "x", "int")]
    assert_rows(catalog.business_columns(frame(spark, COLUMNS_SCHEMA, rows)), rows[1:])


def test_validates_table_names(spark):
    names_df = frame(
        spark, "table_name string", zip([*VALID_NAMES, *INVALID_NAMES, None])
    )
    expected = [
        (name, name in VALID_NAMES) for name in [*VALID_NAMES, *INVALID_NAMES, None]
    ]
    assert_rows(catalog.flag_table_names(names_df), expected)
    assert list(map(require_valid_table_name, VALID_NAMES)) == VALID_NAMES
    for name in INVALID_NAMES:
        with refused("invalid_name"):
            require_valid_table_name(name)


def test_builds_ddl_or_reports_validation_error(spark):
    tables = {
        "plain": [("Key_ID", "decimal"), ('say "%s"', None)],
        "1st": [("op", "float")],
        "a.b": [],
        "bare": [],
        "unusable": [("a", "decimal"), ("A", "int")],
        "twice": [("É", "int"), ("é", "int")],
    }
    assert_rows(
        catalog.build_target_ddl(make_catalog_dfs(spark, **tables)),
        [
            (
                "plain",
                None,
                'CREATE TABLE public.plain ("Key_ID" BIGINT, "say ""%s""" VARCHAR(255))',
            ),
            ("1st", None, 'CREATE TABLE public."1st" ("op" REAL)'),
            ("a.b", "invalid_name", None),
            ("bare", "no_columns", None),
            ("unusable", "bad_type", None),
            ("twice", "duplicate_column", None),
        ],
    )


def test_sorts_columns_by_non_contiguous_ordinals(spark):
    columns = [("t", 30, "c", "int"), ("t", 4, "b", "int"), ("t", 1, "a", "int")]
    catalog_dfs = CatalogFrames(
        frame(spark, TABLES_SCHEMA, [("t", None, "here")]),
        frame(spark, COLUMNS_SCHEMA, columns),
    )
    assert_rows(
        catalog.build_layouts(catalog_dfs).select("columns.column_name"),
        [(["a", "b", "c"],)],
    )


def test_finds_columns_misclassified_as_identifiers(spark):
    columns = [
        ("paid_amount", "decimal(12,2)"),
        ("WIDTH", "decimal"),
        ("guid", "varchar(36)"),
        ("id", "int"),
        ("paid_ID", "int"),
        ("id_old", "int"),
        ("total", "int"),
    ]
    misclassified_df = catalog.find_accidental_identifiers(
        make_catalog_dfs(spark, t=columns).columns
    )
    assert_rows(
        misclassified_df.drop("table_name", "declared_type"),
        [(1, "paid_amount", "BIGINT", "NUMERIC(12,2)"), (2, "WIDTH", "BIGINT", None)],
    )
