"""Strict integer parsing: an optional sign and ASCII digits, nothing else."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def strict_long(text: Column) -> Column:
    """64-bit integer of ``text``, or null if it is not digits or out of range."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """32-bit integer of ``text``, or null if it is not digits or out of range."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))
