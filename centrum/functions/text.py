"""Text rules for the plain-text formats, as Spark column expressions.

Every format stores integers as decimal text with an optional leading sign.
Regular expressions use ``\\z`` (absolute end of input) rather than ``$``: in
Java ``$`` also matches before a final line terminator, so ``"2\\r"`` would pass.
The string-to-int cast trims spaces, so the pattern check must come first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, then one or more ASCII digits, nothing else.
INT_FIELD = r"^[+-]?[0-9]+\z"
# A strict two-field point "x,y".
XY_FIELDS = r"^[+-]?[0-9]+,[+-]?[0-9]+\z"
# What every valid point line begins with: two integer fields, then a comma or the end.
POINT_START = r"^[+-]?[0-9]+,[+-]?[0-9]+(?:,|\z)"
# A real number in a vector centroid line: sign, digits, fraction, exponent.
REAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def strip_one_cr(text: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(text, r"\r\z", "")


def is_int_field(text: Column) -> Column:
    return text.rlike(INT_FIELD)


def int32(text: Column) -> Column:
    """The value of an integer field as a long, or null outside the 32-bit range."""
    return text.try_cast("int").cast("long")


def split_lines(content: Column) -> Column:
    """File text to its lines: split at LF, one trailing CR removed from each
    piece, and the last piece dropped when empty (the final newline)."""
    pieces = F.transform(F.split(content, "\n", -1), strip_one_cr)
    return F.when(
        F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)
    ).otherwise(pieces)


def xy_struct(text: Column) -> Column:
    """Parse a strict ``x,y`` field into ``struct(ok, x, y)``.

    ``ok`` is true when both parts are signed decimal integers within 32 bits.
    """
    parts = F.split(text, ",", 2)
    x = int32(F.get(parts, 0))
    y = int32(F.get(parts, 1))
    ok = text.rlike(XY_FIELDS) & x.isNotNull() & y.isNotNull()
    return F.struct(ok.alias("ok"), x.alias("x"), y.alias("y"))


def point_line_fields(line: Column) -> tuple[Column, Column, Column]:
    """Split a point line into its first field, second field and rest.

    ``x,y,rest`` keeps further commas in ``rest``; missing fields are null.
    """
    parts = F.split(line, ",", 3)
    return F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)


def point_line_reason(line: Column) -> Column:
    """Why a point line (CR already removed) is not a valid point, or null.

    The first rule that applies: ``blank`` (empty), ``fields`` (no comma),
    ``format`` (a coordinate is not sign-and-digits), ``range`` (beyond 32 bits).
    """
    f0, f1, _ = point_line_fields(line)
    return (
        F.when(line == "", F.lit("blank"))
        .when(~line.contains(","), F.lit("fields"))
        .when(~(is_int_field(f0) & is_int_field(f1)), F.lit("format"))
        .when(int32(f0).isNull() | int32(f1).isNull(), F.lit("range"))
    )


def centroid_text(cx: Column, cy: Column) -> Column:
    """The plain decimal text ``cx,cy`` ('-' for negatives, no '+', no padding)."""
    return F.concat_ws(",", cx.cast("string"), cy.cast("string"))
