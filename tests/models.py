"""Scalar pure-Python reference implementations of the conversions, used to verify Spark results."""

import csv
import io
import json
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

PADDING_CHARS = "".join(map(chr, range(0x21)))
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
NUMBER_PATTERN = DECIMAL_PATTERN + r"([eE][+-]?[0-9]+)?"
DATE_PATTERN = r"([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T](.*))?)?)?"
TIME_PATTERN = r"([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(?:\.([0-9]+))?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}


def integer(text, bits=64):
    if not re.fullmatch(DECIMAL_PATTERN, text.strip(PADDING_CHARS)):
        return None
    number = int(Decimal(text.strip(PADDING_CHARS)))
    return number if -(2 ** (bits - 1)) <= number < 2 ** (bits - 1) else None


def decimal(text, precision, scale):
    if not re.fullmatch(NUMBER_PATTERN, text.strip(PADDING_CHARS)):
        return None
    exact = Decimal(text.strip(PADDING_CHARS))
    if exact and exact.adjusted() > 40:
        return None
    result = exact.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP, Context(prec=100))
    return result if result.copy_abs() < 10 ** (precision - scale) else None


def double(text):
    text = text.strip(PADDING_CHARS)
    if re.fullmatch(NUMBER_PATTERN + "[dDfF]?", text):
        return float(text.rstrip("dDfF"))
    return (
        float(text) if re.fullmatch("nan|[+-]?inf(inity)?", text, re.I | re.A) else None
    )


def boolean(text):
    normalized = text.strip(PADDING_CHARS + "\x7f").lower()
    if normalized in ("true", "t", "yes", "y", "1"):
        return True
    return False if normalized in ("false", "f", "no", "n", "0") else None


def day(text):
    match = re.fullmatch(DATE_PATTERN, text.strip(PADDING_CHARS), re.DOTALL)
    try:
        return match and date(*(int(part or 1) for part in match.groups()[:3]))
    except ValueError:
        return None


def timestamp(text):
    if day(text) is None:
        return None
    time_part = re.fullmatch(DATE_PATTERN, text.strip(PADDING_CHARS), re.DOTALL)[4]
    time_match = re.fullmatch(TIME_PATTERN, "0:0" if time_part is None else time_part)
    if not time_match:
        return None
    hour, minute, second, fraction, tz = time_match.groups("")
    micros = int(fraction[:6].ljust(6, "0"))
    utc_offset = (
        0 if tz in ("", "Z") else int(tz[0] + "1") * (int(tz[1:3]) * 60 + int(tz[4:]))
    )
    try:
        local = datetime(
            *day(text).timetuple()[:3], int(hour), int(minute), int(second or 0)
        )
        return local + timedelta(microseconds=micros, minutes=-utc_offset)
    except (ValueError, OverflowError):
        return None


def parse_strict_json(text):
    """Parse the text as JSON, raising ValueError unless it is standard JSON."""

    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def text_list(text):
    try:
        parsed = parse_strict_json(text)
    except ValueError:
        return None
    return parsed if isinstance(parsed, list) else None


def binary(text):
    return bytes.fromhex(text) if re.fullmatch("([0-9a-fA-F]{2})*", text) else None


def convert(text, load_type):
    if text is None or load_type in ("string", "json"):
        return text
    if load_type in INTEGER_BITS:
        return integer(text, INTEGER_BITS[load_type])
    if load_type.startswith("decimal"):
        return decimal(text, *map(int, re.findall("[0-9]+", load_type)))
    conversions = {
        "double": double,
        "boolean": boolean,
        "date": day,
        "timestamp": timestamp,
        "binary": binary,
        "array<string>": text_list,
    }
    return conversions[load_type](text)


def fields(record):
    return [
        field or None for field in next(csv.reader(io.StringIO(record, newline="")))
    ]


def format_csv_record(values, quote_all=False):
    def format_field(value):
        needs_quotes = quote_all or any(character in value for character in ',"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ",".join(format_field(value or "") for value in values)
