"""Convert a staged table's string columns into typed rows for loading."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tableferry.errors import LoadRefused
from tableferry.functions import casts, staged_text
from tableferry.functions.names import named
from tableferry.functions.type_rules import (
    IDENTIFIER_SUBSTRING,
    resolve_text_width,
    resolve_types,
)

# Default truncation length for strings, regardless of their declared width.
DEFAULT_MAX_CHARS = 30
# Column metadata key that stores the target type.
TARGET_TYPE = "target_type"

_MAX_TEXT_LENGTH = 2**31 - 1


class DeclaredColumn(NamedTuple):
    """A business column as declared in the catalog."""

    name: str
    declared_type: str | None


@dataclass(frozen=True)
class LoadRules:
    """Type conversion rules. The defaults are lossy; the audits quantify the data loss.

    id_columns: ``"substring"`` treats every column whose name contains ``id`` as an identifier, so
        numeric ones are cast to 64-bit integers. Also accepts column names, or None to disable.
    max_chars: string truncation length: a number, ``"declared"`` for the target column's width, or
        None for no truncation.
    on_error: ``"null"`` replaces unparseable values with null; ``"fail"`` fails the job.
    source_types: load every column as its exact declared Spark type, including nested types.
    """

    id_columns: Literal["substring"] | Collection[str] | None = "substring"
    max_chars: int | Literal["declared"] | None = DEFAULT_MAX_CHARS
    on_error: Literal["null", "fail"] = "null"
    source_types: bool = False

    def __post_init__(self):
        if isinstance(self.id_columns, str) and self.id_columns != "substring":
            raise ValueError("id_columns is 'substring', a collection of names or None")
        if self.max_chars not in ("declared", None) and not (
            isinstance(self.max_chars, int) and self.max_chars > 0
        ):
            raise ValueError("max_chars is a positive number, 'declared' or None")
        if self.on_error not in ("null", "fail"):
            raise ValueError("on_error is 'null' or 'fail'")
        if self.source_types and self.id_columns:
            raise ValueError(
                "source_types keeps every type, so id_columns must be None"
            )

    def is_identifier(self, name: str) -> bool:
        if self.id_columns == "substring":
            return IDENTIFIER_SUBSTRING in name.lower()
        return name.lower() in {
            id_column.lower() for id_column in self.id_columns or ()
        }


DEFAULT_RULES = LoadRules()
LOSSLESS_RULES = LoadRules(id_columns=None, max_chars=None, source_types=True)


@dataclass(frozen=True)
class ColumnPlan:
    """The type conversion and truncation to apply to one column during a load."""

    name: str
    load_type: str
    target_type: str
    max_chars: int | None = None
    source_type: DataType | None = None
    strict: bool = False

    @property
    def stays_text(self) -> bool:
        if self.source_type is not None:
            return isinstance(self.source_type, StringType)
        return self.load_type in casts.TEXT_TYPES

    def converted(self) -> Column:
        """Convert the raw string column to its planned type. Unparseable values become null."""
        raw_col = named(self.name)
        if self.stays_text:
            return (
                raw_col
                if self.max_chars is None
                else F.substring(raw_col, 1, self.max_chars)
            )
        if self.source_type is not None:
            return staged_text.parse_staged_text(raw_col, self.source_type)
        return casts.convert(raw_col, self.load_type)

    def unreadable(self) -> Column:
        """Return a predicate that is true when a non-null raw value converts to null."""
        return F.isnotnull(named(self.name)) & F.isnull(self.converted())

    def loaded(self) -> Column:
        """Return the output column with its target type in the metadata."""
        value = self.converted()
        if self.strict and not self.stays_text:
            parse_error = F.raise_error(
                F.lit(f"unreadable value in column {self.name}")
            )
            value = F.coalesce(
                value, F.when(F.isnotnull(named(self.name)), parse_error)
            )
        return value.alias(self.name, metadata={TARGET_TYPE: self.target_type})


def plan_columns(
    columns: Sequence[DeclaredColumn], rules: LoadRules = DEFAULT_RULES
) -> list[ColumnPlan]:
    """Build a plan for each column. Raise ``LoadRefused`` if no target can support the schema."""
    if not columns:
        raise LoadRefused("no_columns", "the table has no business columns")
    plans = [
        _plan_column(name, declared_type, rules) for name, declared_type in columns
    ]
    if len({plan.name.lower() for plan in plans}) < len(plans):
        raise LoadRefused("duplicate_column", "two column names are equal but for case")
    return plans


def _plan_column(name: str, declared_type: str | None, rules: LoadRules) -> ColumnPlan:
    resolved_types = resolve_types(declared_type, rules.is_identifier(name))
    if resolved_types is None:
        raise LoadRefused(
            "bad_type",
            f"column {name!r} is {declared_type!r}, but a decimal needs a precision from 1 to 38 "
            "and a scale within it",
        )
    load_type, target_type = resolved_types
    max_chars = None
    if load_type == "string":
        max_chars = rules.max_chars
        if max_chars == "declared":
            max_chars = min(resolve_text_width(target_type), _MAX_TEXT_LENGTH)
        elif max_chars is None and "char(" not in (declared_type or "").lower().replace(
            " ", ""
        ):
            target_type = "TEXT"
    source_type = None
    if rules.source_types:
        source_type = staged_text.to_source_type(declared_type or "string")
    return ColumnPlan(
        name,
        load_type,
        target_type,
        max_chars,
        source_type,
        strict=rules.on_error == "fail",
    )


def drop_op_flag(fields_df: DataFrame) -> DataFrame:
    """Drop the leading operation flag column. Update and delete rows are not filtered out."""
    return fields_df.select(*map(named, fields_df.columns[1:]))


def bind_columns(fields_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Assign column names by position and drop any extra fields."""
    field_names = fields_df.columns
    if len(field_names) < len(column_names):
        raise LoadRefused(
            "too_narrow", f"{len(field_names)} fields for {len(column_names)} columns"
        )
    return fields_df.select(*map(named, field_names[: len(column_names)])).toDF(
        *column_names
    )


def conform(
    raw_df: DataFrame, plans: Sequence[ColumnPlan], keep: Sequence[str] = ()
) -> DataFrame:
    """Cast and truncate columns in one projection. The ``keep`` columns come first, unchanged."""
    return raw_df.select(*map(named, keep), *(plan.loaded() for plan in plans))


def truncate_strings(df: DataFrame, max_chars: int = DEFAULT_MAX_CHARS) -> DataFrame:
    """Truncate every string column of a typed DataFrame to ``max_chars`` code points."""
    return df.withColumns(
        {
            field.name: F.substring(named(field.name), 1, max_chars)
            for field in df.schema
            if isinstance(field.dataType, StringType)
        }
    )


def find_conversion_failures(
    raw_df: DataFrame, plans: Sequence[ColumnPlan], key: str
) -> DataFrame:
    """Return ``key``, ``column_name`` and ``raw_text`` for each value that fails conversion."""
    cast_plans = [plan for plan in plans if not plan.stays_text]
    column_names = F.array(*(F.lit(plan.name) for plan in cast_plans)).cast(
        "array<string>"
    )
    failures = F.array(
        *(F.when(F.isnull(plan.converted()), named(plan.name)) for plan in cast_plans)
    )
    return (
        raw_df.select(
            named(key),
            F.posexplode(failures.cast("array<string>")).alias("_at", "raw_text"),
        )
        .filter(F.isnotnull("raw_text"))
        .select(named(key), F.get(column_names, "_at").alias("column_name"), "raw_text")
    )
