"""Typed values from text fields, as Spark SQL expressions.

Two rule sets are used:

* **Lenient delimited text** (the rules of a Hive ``LazySimpleSerDe`` text
  table): ``\\N`` is NULL; an empty field is ``''`` for a string and NULL for
  anything else; an integer keeps the integer part of ``7.5``; a decimal is
  rounded half up to its scale and is NULL when it needs more integer digits
  than declared; dates and timestamps must be written exactly; ``char(n)``
  keeps the first ``n`` characters and pads with spaces.
* **Strict CSV values**: a field that does not read as the type is NULL.

Each rule is a SQL expression string over a field expression, so the same
definition serves ``selectExpr`` on a DataFrame and the body of a catalog
view. Every rule is a built-in expression (regex match plus ``try_cast``), so
it stays inside whole-stage code generation and never raises under ANSI mode.
"""

from __future__ import annotations

import re

# Text patterns (Java regex, written for SQL string literals). They end in \\z, as $ would let a line end follow.
LENIENT_INT = r"^-?[0-9]+(\\.[0-9]*)?\\z"
SIGNED_DIGITS = r"^-?[0-9]+\\z"
OPTIONALLY_SIGNED_DIGITS = r"^[+-]?[0-9]+\\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"

NULL_MARKER = "\\\\N"  # the two characters backslash and N, as a SQL literal body

_DECIMAL = re.compile(r"^decimal\((\d+),\s*(\d+)\)$")
_CHAR = re.compile(r"^char\((\d+)\)$")


def normalize_type(dtype: str) -> str:
    t = dtype.strip().lower()
    if t == "decimal":
        return "decimal(10,0)"
    if t in ("integer",):
        return "int"
    if t in ("long",):
        return "bigint"
    if t in ("timestamp_ntz",):
        return "timestamp"
    return t.replace(" ", "")


def lenient_value(field: str, dtype: str) -> str:
    """SQL for one field of a lenient delimited text row read as ``dtype``.

    ``field`` is a SQL expression that is NULL when the row has no such field.
    """
    t = normalize_type(dtype)
    f = f"nullif({field}, '{NULL_MARKER}')"
    if t == "string":
        return f
    if t in ("int", "bigint", "smallint", "tinyint"):
        sql_t = {"int": "INT", "bigint": "BIGINT", "smallint": "SMALLINT", "tinyint": "TINYINT"}[t]
        return (
            f"CASE WHEN {f} RLIKE '{LENIENT_INT}' "
            f"THEN try_cast(regexp_extract({f}, '^(-?[0-9]+)', 1) AS {sql_t}) END"
        )
    m = _DECIMAL.match(t)
    if m:
        return f"CASE WHEN {f} RLIKE '{DECIMAL_NUMBER}' THEN try_cast({f} AS DECIMAL({m.group(1)},{m.group(2)})) END"
    if t in ("double", "float"):
        return f"CASE WHEN {f} RLIKE '{DECIMAL_NUMBER}' THEN try_cast({f} AS {t.upper()}) END"
    if t == "date":
        return f"CASE WHEN {f} RLIKE '{ISO_DATE}' THEN try_cast({f} AS DATE) END"
    if t == "timestamp":
        return f"CASE WHEN {f} RLIKE '{ISO_TIMESTAMP}' THEN try_cast({f} AS TIMESTAMP_NTZ) END"
    m = _CHAR.match(t)
    if m:
        n = int(m.group(1))
        return f"CASE WHEN {f} IS NOT NULL THEN rpad(substring({f}, 1, {n}), {n}, ' ') END"
    if t == "boolean":
        return f"CASE lower({f}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    raise ValueError(f"unsupported column type for delimited text: {dtype}")


def lenient_result_type(dtype: str) -> str:
    """The Spark type a lenient field is read into (``char(n)`` is stored as string)."""
    t = normalize_type(dtype)
    if _CHAR.match(t):
        return "string"
    if t == "timestamp":
        return "timestamp_ntz"
    return t


def strict_value(field: str, dtype: str, signed_plus: bool = False) -> str:
    """SQL for a CSV field read strictly as ``dtype``: anything that is not the type is NULL.

    Integers are digits with an optional '-' (also '+' when ``signed_plus``);
    decimals and doubles are plain decimal numbers without exponent.
    """
    t = normalize_type(dtype)
    f = f"nullif({field}, '')"
    if t == "string":
        return f
    if t in ("int", "bigint", "smallint", "tinyint"):
        pattern = OPTIONALLY_SIGNED_DIGITS if signed_plus else SIGNED_DIGITS
        return f"CASE WHEN {f} RLIKE '{pattern}' THEN try_cast({f} AS {t.upper()}) END"
    m = _DECIMAL.match(t)
    if m:
        return f"CASE WHEN {f} RLIKE '{DECIMAL_NUMBER}' THEN try_cast({f} AS DECIMAL({m.group(1)},{m.group(2)})) END"
    if t in ("double", "float"):
        return f"CASE WHEN {f} RLIKE '{DECIMAL_NUMBER}' THEN try_cast({f} AS {t.upper()}) END"
    if t == "date":
        return f"CASE WHEN {f} RLIKE '{ISO_DATE}' THEN try_cast({f} AS DATE) END"
    if t == "timestamp":
        return f"CASE WHEN {f} RLIKE '{ISO_TIMESTAMP}' THEN try_cast({f} AS TIMESTAMP_NTZ) END"
    raise ValueError(f"unsupported column type for CSV: {dtype}")


def whole_number_text(field: str, target: str = "BIGINT") -> str:
    """A count written as digits, optionally followed by '.0' (``123.0``), else NULL."""
    return (
        f"CASE WHEN {field} RLIKE '^-?[0-9]+(\\\\.0)?\\\\z' "
        f"THEN try_cast(regexp_extract({field}, '^(-?[0-9]+)', 1) AS {target}) END"
    )


def separator_regex(sep: str) -> str:
    """A ``split`` pattern matching ``sep`` literally, as a SQL literal body."""
    return "".join("\\\\" + ch if not ch.isalnum() else ch for ch in sep)
