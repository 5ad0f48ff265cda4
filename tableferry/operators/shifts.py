"""Detect records whose fields are shifted into adjacent columns.

An extra comma shifts all subsequent fields one column to the right, and a missing comma shifts them
to the left. Positional column mapping loads such records without raising an error.

The detector is an unsupervised naive Bayes model. The text is scanned once to reduce each record to
a signature (``outline``) of its field shapes, where a shape encodes value kind and length band. The
model counts shape frequencies per location and position. A distinct signature is flagged if some
suffix of its fields is much more likely when shifted by one column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.fields import split_raw_fields, unquote
from tableferry.operators.catalog import CatalogFrames
from tableferry.operators.cells import get_staged_columns, drop_blank_lines
from tableferry.operators.joins import lookup
from tableferry.storage import materialize

# Minimum log odds (natural log) required to flag a record as shifted.
MIN_EVIDENCE = 8.0

# Maps each shift direction to the adjacent column the shifted fields would have come from.
_NEIGHBOUR_BY_SHIFT = {1: "left_neighbour", -1: "right_neighbour"}
_NUM_KINDS = 10
_NUM_LENGTH_BANDS = 7
_NUM_SHAPES = 1 + _NUM_KINDS * _NUM_LENGTH_BANDS
_SMOOTHING = 0.5
# Log odds added if a record's field count is consistent with the shift, and subtracted otherwise.
_WIDTH_EVIDENCE = 2.0


def detect_shifted_records(
    staged_df: DataFrame,
    catalog: CatalogFrames,
    learn_from: DataFrame | None = None,
    min_evidence: float = MIN_EVIDENCE,
) -> DataFrame:
    """Return one row per catalog entry and record with a suspected column shift.

    ``shift`` is 1 for a right shift and -1 for a left shift. ``from_column`` is the first column
    that would receive its neighbour's value, and ``evidence`` is the log odds of the shift. The
    model is trained on ``learn_from`` if provided, otherwise on the staged records.
    """
    signatures_df = materialize(_with_shape_signatures(staged_df))
    fields_df = _explode_signature_fields(signatures_df)
    training_df = (
        fields_df
        if learn_from is None
        else _explode_signature_fields(_with_shape_signatures(learn_from))
    )
    position_window = Window.partitionBy("table_name").orderBy("position")
    neighbour_log_probs = {
        neighbour: F.coalesce(F.lag("own", shift).over(position_window), "own")
        for shift, neighbour in _NEIGHBOUR_BY_SHIFT.items()
    }
    column_models_df = (
        get_staged_columns(signatures_df, catalog)
        .withColumn("table_width", F.count("*").over(Window.partitionBy("table_name")))
        .join(_fit_shape_model(training_df), ["location", "position"])
        .withColumns(neighbour_log_probs)
    )
    shifted_df = (
        lookup(fields_df, column_models_df, ["location", "position"])
        .withColumn(
            "reading", F.greatest(*map(_suffix_shift_evidence, _NEIGHBOUR_BY_SHIFT))
        )
        .filter(F.col("reading.evidence") >= min_evidence)
        .groupBy("table_name", "outline")
        .agg(F.max("reading").alias("reading"))
        .select("table_name", "outline", "reading.*")
    )
    return lookup(signatures_df, shifted_df, "outline").select(
        "table_name", "record_id", "file_name", "shift", "from_column", "evidence"
    )


def _with_shape_signatures(staged_df: DataFrame) -> DataFrame:
    """Replace each record's text with its field ``shapes`` (flag first) and their hash."""
    shapes = F.transform(
        F.transform(split_raw_fields(F.col("record_text")), unquote), _encode_shape
    )
    return (
        drop_blank_lines(staged_df)
        .select("location", "record_id", "file_name", shapes.alias("shapes"))
        .withColumn("outline", F.xxhash64("location", "shapes"))
    )


def _explode_signature_fields(signatures_df: DataFrame) -> DataFrame:
    """Return one row per distinct signature and field, with its record count in ``records``."""
    return (
        signatures_df.groupBy("location", "outline", "shapes")
        .agg(F.count("*").alias("records"))
        .withColumn("last_position", F.array_size("shapes") - 1)
        .select("*", F.posexplode("shapes").alias("position", "shape"))
        .drop("shapes")
    )


def _encode_shape(value: Column) -> Column:
    """Encode a value's kind and length band as an integer below ``_NUM_SHAPES``; null is 0."""
    length_band = F.least(
        F.log2(F.octet_length(value)).cast("int"), F.lit(_NUM_LENGTH_BANDS - 1)
    )
    return F.when(F.isnull(value), 0).otherwise(
        1 + _classify_value(value) * _NUM_LENGTH_BANDS + length_band
    )


def _classify_value(value: Column) -> Column:
    """Return a value's kind as an integer below ``_NUM_KINDS``.

    Uses simple character checks because regexes would be several times more expensive.
    """
    first_char_code = F.ascii(value)
    decimal_places = F.octet_length(F.substring_index(value, ".", -1))
    time, money, fraction, date, integer, nested, phrase, code, word, other = range(
        _NUM_KINDS
    )
    numeric_kind = (
        F.when(value.contains(":"), time)
        .when(
            value.contains("."), F.when(decimal_places <= 2, money).otherwise(fraction)
        )
        .when(F.substring(value, 5, 1) == "-", date)
        .otherwise(integer)
    )
    return (
        F.when(first_char_code < ord("+"), other)
        .when(first_char_code <= ord("9"), numeric_kind)
        .when(first_char_code.isin(ord("["), ord("{")), nested)
        .when(value.contains(" "), phrase)
        .when(F.upper(value) == value, code)
        .otherwise(word)
    )


def _fit_shape_model(fields_df: DataFrame) -> DataFrame:
    """Compute smoothed shape log probabilities (``own``) per location and position."""

    def log_probability(shape: Column) -> Column:
        shape_count = F.zeroifnull(F.try_element_at("seen", shape))
        return F.log(
            (shape_count + _SMOOTHING) / (F.col("total") + _SMOOTHING * _NUM_SHAPES)
        )

    all_shapes = F.sequence(F.lit(0), F.lit(_NUM_SHAPES - 1))
    return (
        fields_df.groupBy("location", "position", "shape")
        .agg(F.sum("records").alias("records"))
        .groupBy("location", "position")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("shape", "records"))).alias(
                "seen"
            ),
            F.sum("records").alias("total"),
        )
        .select(
            "location",
            "position",
            F.transform(all_shapes, log_probability).alias("own"),
        )
    )


def _suffix_shift_evidence(shift: int) -> Column:
    """Compute the ``evidence`` that this and all subsequent fields are offset by ``shift``."""
    log_likelihood_ratio = F.get(_NEIGHBOUR_BY_SHIFT[shift], "shape") - F.get(
        "own", "shape"
    )
    suffix_window = Window.partitionBy("table_name", "outline").orderBy(
        F.desc("position")
    )
    width_matches_shift = F.col("last_position") == F.col("table_width") + shift
    width_evidence = F.when(width_matches_shift, _WIDTH_EVIDENCE).otherwise(
        -_WIDTH_EVIDENCE
    )
    return F.struct(
        (F.sum(log_likelihood_ratio).over(suffix_window) + width_evidence).alias(
            "evidence"
        ),
        F.lit(shift).alias("shift"),
        F.col("column_name").alias("from_column"),
    )
