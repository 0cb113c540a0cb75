"""Column expressions for delimited text: splitting, trimming and number checks.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 (controls and space) at either end of a field.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+$"
# A base-10 integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A plain decimal number such as 4, 4.0, 4.5 or .5, with an optional sign.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


# Characters U+0000 to U+0020 inside a character class.
_CONTROL_CLASS = r"[\x00-\x20]"


def line_pattern(separator: str, kinds: list[str]) -> str:
    """A regex matching a whole line whose leading fields, trimmed of controls, have the given kinds.

    ``kinds`` holds 'int', 'decimal' or 'text' per required field; further
    fields are allowed. Equivalent to splitting on ``separator``, trimming each
    field and matching it, but evaluated as one pass over the line.
    """
    sep = "\\" + separator
    body = {"int": INTEGER_PATTERN[1:-1], "decimal": DECIMAL_PATTERN[1:-1], "text": f"[^{sep}]*"}
    fields = [f"{_CONTROL_CLASS}*{body[k]}{_CONTROL_CLASS}*" if k != "text" else body[k] for k in kinds]
    return "(?s)^" + sep.join(fields) + f"({sep}.*)?\\z"


def strip_controls(col: Column) -> Column:
    """Trim every character up to U+0020 from both ends (``trim`` keeps tabs)."""
    return F.regexp_replace(col, _EDGE_CONTROLS, "")


def split_line(value: Column, separator: str) -> Column:
    """Split a raw line on a literal separator into fields trimmed of controls, keeping empty fields.

    One regex pass removes the controls around every separator and at both
    ends of the line (which also drops a trailing carriage return), then the
    line is split once.
    """
    sep = "\\" + separator
    cleaned = F.regexp_replace(value, f"{_CONTROL_CLASS}*({sep}){_CONTROL_CLASS}*|^{_CONTROL_CLASS}+|{_CONTROL_CLASS}+\\z", "$1")
    return F.split(cleaned, sep, -1)


def field(parts: Column, index: int) -> Column:
    """The field at 0-based ``index`` of a ``split_line`` result, or NULL past the end."""
    return F.get(parts, index)


def parse_long(text: Column) -> Column:
    """A base-10 integer that fits 64 bits, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """A plain decimal number as a double, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
