"""SQL dialects for the supported target databases."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tableferry.functions import staged_text
from tableferry.functions.names import double_quoted, named, require_valid_table_name
from tableferry.functions.type_rules import resolve_types
from tableferry.operators.catalog import TARGET_SCHEMA
from tableferry.operators.conform import TARGET_TYPE


class Dialect(ABC):
    """Database-specific connection settings, table naming and type mappings."""

    jdbc_class: str
    # Default connection properties and options for Spark's JDBC reader and writer.
    connection_properties: Mapping[str, str] = {}
    spark_options: Mapping[str, str] = {}
    # SQLSTATE codes that indicate a missing table or schema.
    missing_table_states: tuple[str, ...]

    @abstractmethod
    def table(self, name: str) -> str:
        """Return the qualified SQL identifier for a valid table name."""

    @abstractmethod
    def list_tables(self) -> str:
        """Return a query that lists all target table names."""

    @abstractmethod
    def sends_as_text(self, field: StructField) -> bool:
        """Return whether this column is serialized as text over JDBC."""

    def column_type(self, field: StructField) -> str:
        """Return the SQL type set by the load rules, or a default that fits every value."""
        if TARGET_TYPE in field.metadata:
            return field.metadata[TARGET_TYPE]
        load_type, target_type = resolve_types(
            staged_text.to_declared_type(field), False
        )
        return "TEXT" if load_type == "string" else target_type

    def row_hash(self, columns: Sequence[str]) -> str | None:
        """Return SQL for an evenly distributed integer row hash, or None if unsupported."""
        return None

    def create_table(self, name: str, schema: StructType, *constraints: str) -> str:
        column_defs = (
            f"{double_quoted(field.name)} {self.column_type(field)}" for field in schema
        )
        return f"CREATE TABLE {self.table(name)} ({', '.join([*column_defs, *constraints])})"

    def encode(self, field: StructField) -> Column:
        value = named(field.name)
        if self.sends_as_text(field):
            value = staged_text.flatten(value, field.dataType).cast("string")
        return value.alias(field.name)

    def decode(self, field: StructField) -> Column:
        value = named(field.name)
        if self.sends_as_text(field):
            value = staged_text.parse_staged_text(value, field.dataType)
        return value.cast(field.dataType).alias(field.name)


class Postgres(Dialect):
    """Dialect for PostgreSQL and compatible databases."""

    jdbc_class = "org.postgresql.Driver"
    # Require SSL, allow strings to bind to JSONB, and batch inserts into multi-row statements.
    connection_properties = {
        "ssl": "true",
        "sslmode": "require",
        "stringtype": "unspecified",
        "reWriteBatchedInserts": "true",
    }
    missing_table_states = ("42P01", "3F000")

    def __init__(self, schema: str = TARGET_SCHEMA):
        self.schema = require_valid_table_name(schema).lower()

    def table(self, name: str) -> str:
        return f"{self.schema}.{double_quoted(name) if name[0].isdigit() else name}"

    def list_tables(self) -> str:
        return (
            f"SELECT tablename::text FROM pg_tables WHERE schemaname = '{self.schema}'"
        )

    def sends_as_text(self, field: StructField) -> bool:
        """Return True for nested types, which are sent as JSON. String arrays stay native."""
        if isinstance(field.dataType, ArrayType):
            return not isinstance(field.dataType.elementType, StringType)
        return isinstance(field.dataType, (MapType, StructType))

    def column_type(self, field: StructField) -> str:
        return "JSONB" if self.sends_as_text(field) else super().column_type(field)

    def row_hash(self, columns: Sequence[str]) -> str:
        return f"hashtext(ROW({', '.join(map(double_quoted, columns))})::text)"


class Derby(Dialect):
    """Dialect for Spark's bundled Derby database, used to test JDBC loads without a server."""

    jdbc_class = "org.apache.derby.jdbc.EmbeddedDriver"
    # Disable predicate pushdown: strings are stored as CLOBs, which Derby cannot compare.
    spark_options = {"pushDownPredicate": "false"}
    missing_table_states = ("42X05", "42Y07")

    _MAX_PRECISION = 31

    def table(self, name: str) -> str:
        return f"APP.{double_quoted(name.lower())}"

    def list_tables(self) -> str:
        return "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"

    def sends_as_text(self, field: StructField) -> bool:
        """Use text where Derby lacks support: nested types, NaN, infinity and wide decimals."""
        if isinstance(field.dataType, DecimalType):
            return field.dataType.precision > self._MAX_PRECISION
        return isinstance(
            field.dataType, (FloatType, DoubleType, *staged_text.NESTED_TYPES)
        )

    def column_type(self, field: StructField) -> str:
        # Spark binds null strings as CLOBs, which Derby rejects for VARCHAR columns.
        if isinstance(field.dataType, StringType) or self.sends_as_text(field):
            return "CLOB"
        return (
            "BLOB"
            if isinstance(field.dataType, BinaryType)
            else super().column_type(field)
        )
