"""Whole-column transforms used by every profile.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ltvforge.schemas import MONEY

# An accepted event time: date, 'T', time with a 1- to 6-digit fraction, and a
# zone written as Z, +HH:MM, -HH:MM, +HHMM or -HHMM.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|[+-]\d{2}:\d{2}|[+-]\d{4})\z"

# A plain decimal number with an optional sign and no thousands separators.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"

# Characters stripped from both ends of an order amount, then white space.
CURRENCY_CHARS = "USD"

# White space as a regular expression's \s knows it: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"

# A number of a JSON text with all that lies between it and the one before; strings are passed over whole.
JSON_NUMBER = (
    r'(?s)\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=\s*+(?:[,\]}]|\z))"
)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_instant(event_time: str | Column = "event_time") -> Column:
    """The instant written in an ISO-8601 time with offset; null if it does not parse."""
    return _try_cast(_col(event_time), "timestamp")


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def time_is_good(event_time: str | Column = "event_time") -> Column:
    """True when the time has the accepted shape and names a real date and time."""
    c = _col(event_time)
    return F.coalesce(c.rlike(TIME_PATTERN) & event_instant(c).isNotNull(), F.lit(False))


def event_date(event_time: str | Column = "event_time") -> Column:
    """The calendar date written in the time, in the event's own offset."""
    return _try_cast(F.substring(_col(event_time), 1, 10), "date")


def weekday_monday0(d: str | Column) -> Column:
    """Day of the week, Monday 0 to Sunday 6."""
    return F.weekday(_col(d))


def monday_week(d: str | Column) -> Column:
    """Monday-to-Sunday week, labelled with the Sunday before its Monday.

    A Sunday belongs to the week that started six days earlier, so it maps to
    the Sunday a week before it.
    """
    c = _col(d)
    return F.date_sub(c, weekday_monday0(c) + 1)


def sunday_week(d: str | Column) -> Column:
    """Sunday-to-Saturday week, labelled with its own Sunday."""
    c = _col(d)
    return F.date_sub(c, F.dayofweek(c) - 1)


def _amount_text(total_amount: Column) -> Column:
    stripped = F.btrim(total_amount, F.lit(CURRENCY_CHARS))
    return F.btrim(stripped, F.lit(WHITE_SPACE))


def parse_amount(total_amount: str | Column = "total_amount") -> Column:
    """Exact cents of a text amount such as '12.34 USD' or 'USD 12.34'.

    The characters U, S and D are removed from both ends, then white space.
    An empty remainder is 0.  A plain decimal number is rounded half away from
    zero to cents.  Anything else, and null, gives null.
    """
    t = _amount_text(_col(total_amount))
    return (
        F.when(t == "", F.lit(0).cast(MONEY))
        .when(t.rlike(NUMBER_PATTERN), _try_cast(t, "decimal(18,2)"))
    )


def amount_is_good(total_amount: str | Column = "total_amount") -> Column:
    """True when :func:`parse_amount` gives a value."""
    return F.coalesce(parse_amount(total_amount).isNotNull(), F.lit(False))


def quoted_numbers(text: str | Column) -> Column:
    """A JSON text with its numbers as strings that start with a null character.

    The parser would write a number anew (``1.50`` as ``1.5``); as a string it
    keeps its digits, and :func:`as_written` gives them back.
    """
    return F.regexp_replace(_col(text), JSON_NUMBER, r'$1"\\u0000$2"')


def as_written(value: Column) -> Column:
    """A value parsed from :func:`quoted_numbers`, with its numbers as they were."""
    return F.when(value.startswith("\0"), F.substr(value, F.lit(2))).otherwise(
        F.regexp_replace(value, r'"\\u0000([^"]*+)"', "$1")
    )


def json_array(text: str | Column) -> Column:
    """The elements of a text that is one JSON array, each as text; null for any other text.

    An array around the text shows what follows the first value, which the
    parser would pass over.
    """
    outer = F.from_json(F.concat(F.lit("["), quoted_numbers(text), F.lit("]")), "array<array<string>>", STRICT_JSON)
    return F.when(F.size(outer) == 1, F.transform(F.get(outer, F.lit(0)), as_written))


def _tags_array(tags: str | Column) -> Column:
    """The text of a tags array; a lone object counts as an array of one."""
    t = F.trim(_col(tags))
    return F.when(t.startswith("{"), F.concat(F.lit("["), t, F.lit("]"))).otherwise(t)


def tag_objects(tags: str | Column = "tags") -> Column:
    """The object elements of a tags text, each as its compact JSON text.

    A lone object counts as an array of one; an array keeps its object
    elements in order; anything else (null, a JSON string, invalid JSON) gives
    null.  An empty array gives an empty array.
    """
    return F.filter(json_array(_tags_array(tags)), lambda e: F.ltrim(e).startswith("{"))


def typed_tags(tags: str | Column = "tags") -> Column:
    """Tags as an array of string maps; non-string values keep their JSON text.

    An array that holds nothing but objects is parsed in one go; any other text
    is taken apart first.
    """
    return F.coalesce(_object_maps(_tags_array(tags)), F.transform(tag_objects(tags), tag_map))


def _object_maps(text: Column) -> Column:
    """The maps of a JSON array that holds only objects; null for other texts.

    Each lambda names a parsed value, which would be parsed again wherever it is repeated.
    """
    # A written null character would be taken for the mark of a number.
    unmarked = F.when(~text.contains("\\u0000"), text)
    outer = F.from_json(F.concat(F.lit("["), quoted_numbers(unmarked), F.lit("]")), "array<array<map<string,string>>>", STRICT_JSON)
    single = F.get(F.filter(F.array(outer), lambda o: F.size(o) == 1), F.lit(0))
    maps = F.transform(single, lambda tags: F.when(F.forall(tags, lambda m: m.isNotNull()), F.transform(tags, _written_map)))
    return F.get(maps, F.lit(0))


def tag_map(element: Column) -> Column:
    """Keys and values of a tag object; a JSON null is the text ``null``."""
    return _written_map(F.from_json(quoted_numbers(element), "map<string,string>"))


def _written_map(parsed: Column) -> Column:
    return F.transform_values(parsed, lambda _, v: F.coalesce(as_written(v), F.lit("null")))
