"""Recognising text that holds exactly one JSON object.

Spark's JSON reader stops after the first value, so ``{"a":1} junk`` and
``{"a":1}{"b":2}`` parse as if they were clean. Stream records must be one
object and nothing else. The text is therefore read as the first item of an
array that ends with an object holding a number derived from the text itself: only
if the text is exactly one value does the array have two items and end with that number.
The reader skips over the text's own fields, so none are built to be thrown away.
Everything runs inside the JVM, and what the reader refuses (broken escapes,
raw control characters, nesting beyond its limit) is not an object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = r"^[ \t\n\r]*$"
STRING = r'"(?:[^"\\]|\\.)*+"'
# Spellings of infinity that the reader takes, but no message may use.
FOREIGN_NUMBERS = ("INF", "+I")


def _has_foreign_number(text: Column) -> Column:
    return text.contains(FOREIGN_NUMBERS[0]) | text.contains(FOREIGN_NUMBERS[1])


def object_text(text: Column) -> Column:
    """``text`` if it holds exactly one JSON object, else null.

    NaN, Infinity and -Infinity are accepted as numbers, as the sensor
    firmware writes them.
    """
    mark = F.xxhash64(text).cast("string")
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',{"end":'), mark, F.lit("}]")),
                        "array<struct<end string>>", {"allowSingleQuotes": "false"})
    whole = (F.size(items) == 2) & (F.get(items, F.lit(1))["end"] == mark)
    # Only the few texts that hold such letters at all are searched outside their strings.
    whole &= ~(_has_foreign_number(text) & _has_foreign_number(F.regexp_replace(text, STRING, "")))
    return F.when(text.rlike(r"^[ \t\n\r]*\{") & whole, text)


def is_blank(text: Column) -> Column:
    """Empty or only JSON white space."""
    return text.rlike(BLANK)
