"""Conversion rules from raw event-file text to typed values.

Each function maps a string column to its typed value, or to null when the
text does not convert.  A null input stays null, so callers can tell a missing
field (null in, null out) from an invalid one (text in, null out).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trailing zone designation on an event time: " UTC", "Z" or, behind a time of
# day, a numeric offset such as "+01:00" or "-0500".  The zone is dropped and the
# written wall-clock time kept.
ZONE_NAME = r"\s*(UTC|GMT|Z)$"
ZONE_OFFSET = r"(:[0-9.]+)\s*[+-]\d{2}(:?\d{2})?$"

# Integer text: optional sign and digits, spaces allowed around it.
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"

# Money text once "$" and "," are removed: optional sign, digits, optional
# fraction of any length.
MONEY_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"

# A UUID written 8-4-4-4-12 in hexadecimal, either case.
MONEY_TYPE = "decimal(19,2)"

UUID_TEXT = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def parse_event_time(text: Column) -> Column:
    """Zone-less timestamp of the written wall-clock time; null if unreadable."""
    wall_clock = F.trim(F.regexp_replace(F.regexp_replace(text, ZONE_OFFSET, "$1"), ZONE_NAME, ""))
    return _try_cast(wall_clock, "timestamp_ntz")


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def parse_integer(text: Column, type_name: str = "int") -> Column:
    """Integer of ``type_name`` (``int`` or ``bigint``); null if not integer text or out of range."""
    return F.when(text.rlike(INTEGER_TEXT), _try_cast(F.trim(text), type_name))


def parse_money(text: Column) -> Column:
    """``decimal(19,2)`` from money text such as ``$1,234.50``, rounding half away from zero."""
    bare = F.regexp_replace(text, r"[$,]", "")
    return F.when(bare.rlike(MONEY_TEXT), _try_cast(F.trim(bare), MONEY_TYPE))


def parse_uuid(text: Column) -> Column:
    """Lower-case UUID text; null unless written 8-4-4-4-12 in hexadecimal."""
    return F.when(text.rlike(UUID_TEXT), F.lower(text))
