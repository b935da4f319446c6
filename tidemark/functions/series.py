"""Series messages ``code|yyyyMMdd|value``: decoding, parsing and formatting rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import split_literal, to_int

DAY_FORMAT = "yyyyMMdd"


def decode_utf8(c: Column) -> Column:
    """Binary to string as UTF-8, each invalid byte sequence becoming U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(c.cast("string"))


def series_fields(value: Column) -> tuple[Column, Column, Column, Column]:
    """(valid, code, day, value) for a decoded message.

    Valid means exactly three ``|``-separated fields: a non-empty code, a day
    of exactly eight digits that is a real calendar date, and an integer
    within INT (surrounding white space allowed; no decimals or exponents).
    """
    parts = split_literal(value, "|")
    code = F.get(parts, 0)
    day_text = F.get(parts, 1)
    day = F.when(day_text.rlike(r"^[0-9]{8}$"), F.try_to_date(day_text, DAY_FORMAT))
    day = F.when(F.date_format(day, DAY_FORMAT) == day_text, day)
    number = to_int(F.get(parts, 2))
    valid = (
        value.isNotNull()
        & (F.size(parts) == 3)
        & (F.length(code) > 0)
        & day.isNotNull()
        & number.isNotNull()
    )
    return valid, code, day, number


def format_message(code: Column, day: Column, value: Column) -> Column:
    """``code|yyyyMMdd|value`` with the value as a plain decimal integer."""
    return F.concat_ws("|", code, F.date_format(day, DAY_FORMAT), value.cast("string"))
