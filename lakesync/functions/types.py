"""Declared target types of the column mapping, and conversion of stage text to them."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_VARCHAR = re.compile(r"^\s*(TEXT|VARCHAR\s*\(\s*\d+\s*\))\s*$", re.IGNORECASE)
_DECIMAL = re.compile(r"^\s*DECIMAL\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)\s*$", re.IGNORECASE)
# Declared names that map to a Spark type of a different spelling.
_SIMPLE = {"INT": "int", "INTEGER": "int", "BIGINT": "bigint", "BOOLEAN": "boolean", "DATE": "date",
           "TIMESTAMP": "timestamp", "DOUBLE": "double", "FLOAT": "float", "SMALLINT": "smallint"}

DECIMAL_TEXT = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def is_text_type(declared: str | None) -> bool:
    """TEXT, VARCHAR(n) and an undeclared (NULL) type all stage as text."""
    return declared is None or bool(_VARCHAR.match(declared))


def spark_type(declared: str | None) -> str:
    """The Spark type name of a declared type; names compare without regard to case."""
    if is_text_type(declared):
        return "string"
    m = _DECIMAL.match(declared)
    if m:
        return f"decimal({int(m.group(1))},{int(m.group(2))})"
    key = declared.strip().upper()
    return _SIMPLE.get(key, declared.strip().lower())


def trimmed(text: Column) -> Column:
    """Text without surrounding white space: spaces, tabs and line ends."""
    return F.btrim(text, F.lit(" \t\n\r\x0b\x0c"))


def text_to_type(text: Column, type_name: str) -> Column:
    """Convert stage text to a Spark type; NULL where it does not convert or overflows.

    Surrounding white space is ignored and empty text gives NULL. Booleans accept true/false in any
    case. Numbers accept decimal and scientific text; decimals round half up, and integers accept
    whole numbers only, such as 12, 12.0 and 1.2E1.
    """
    t = trimmed(text)
    if type_name == "string":
        return text
    if type_name == "boolean":
        low = F.lower(t)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    numeric = t.rlike(DECIMAL_TEXT)
    if type_name.startswith("decimal"):
        return F.when(numeric, t.try_cast(type_name))
    if type_name in ("int", "bigint", "smallint"):
        exact = t.try_cast("decimal(38,18)")
        return F.when(numeric & (exact == F.floor(exact)), exact.try_cast(type_name))
    if type_name in ("double", "float"):
        return F.when(numeric, t.try_cast(type_name))
    return t.try_cast(type_name)
