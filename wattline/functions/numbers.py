"""Reading measures from text.

Measures arrive as JSON numbers, as numeric text (``"12"``, ``" 12.0 "``), as
``"ND"``, as empty text or as a bare ``NaN``.  These expressions turn such
text into 32-bit integers the way the record defines: blanks removed,
truncated toward zero, missing values null, and anything else flagged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or scientific notation, optional sign.
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same with surrounding blanks; Spark's numeric casts skip such blanks
# themselves, so text matching this needs no separate trim.
PADDED_NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
BLANK_TEXT = r"^\s*$"
# Within these characters, Spark's DOUBLE cast reads the same texts as NUMERIC_TEXT.
NUMERIC_CHARACTERS = r"^[-+.0-9eE]*$"
BLANKS = " \t\r\n"

# How a bare NaN reads once a JSON document is parsed into text values.
BARE_NAN = '"NaN"'


def strip_blanks(c: Column) -> Column:
    return F.btrim(c, F.lit(BLANKS))


def truncate_to_int(text: Column) -> Column:
    """Numeric text as a 32-bit integer truncated toward zero; null when out of range.

    ``try_cast`` from DOUBLE to INT truncates and yields null on overflow, so
    the range check needs no separate expression.  Callers check the text
    against ``NUMERIC_TEXT`` first, since a DOUBLE cast also reads forms
    such as ``1d`` or ``Infinity``.
    """
    return text.try_cast("double").try_cast("int")


def int_from_text(text: Column, plain: Column | None = None) -> Column:
    """Numeric text (surrounding blanks ignored) truncated toward zero, else null.

    ``plain`` says that ``are_plain`` holds for the text, which then needs no
    pattern match of its own.
    """
    numeric = text.rlike(PADDED_NUMERIC_TEXT)
    return F.when(numeric if plain is None else (plain & (text != "")) | numeric, truncate_to_int(text))


def are_plain(texts: list[Column]) -> Column:
    """True when all texts together hold nothing but characters of plain numbers; nulls are skipped."""
    return F.concat_ws("", *texts).rlike(NUMERIC_CHARACTERS)


def is_blank(text: Column) -> Column:
    return text.rlike(BLANK_TEXT)


def int_text_is_bad(text: Column) -> Column:
    """True when non-blank text is not a finite number within the 32-bit range."""
    return F.coalesce(~is_blank(text) & int_from_text(text).isNull(), F.lit(False))


def any_unread(texts: dict[str, Column]) -> Column:
    """True when a non-blank text gave no number in the column that it is listed under."""
    # Texts put together are blank only if each of them is.
    return ~is_blank(F.concat_ws("", *[F.when(F.col(name).isNull(), text) for name, text in texts.items()]))


def json_text(raw: Column) -> Column:
    """Text field of a parsed message: kept as written; a bare NaN gives null."""
    return F.when(raw != F.lit(BARE_NAN), raw)
