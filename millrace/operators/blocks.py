"""Blocks of rows, packed into one row each, that all have to meet each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

# Parts that each side is dealt into; every pair of parts is a task.
PARTS = 48


def meetings(left: DataFrame, right: DataFrame, left_key: str, right_key: str, condition: Column | None = None) -> DataFrame:
    """Every row of one stored table beside every row of another, or beside those that meet a condition.

    A task reads its two parts where they lie. Nothing is copied for each meeting, so
    the disk holds every block once, however many blocks it meets. The keys only deal
    the blocks out evenly; no column name may stand on both sides.
    """
    sides = []
    for side, key in ((left, left_key), (right, right_key)):
        parts = max(1, min(PARTS, side.count()))
        sides.append(side.repartitionByRange(parts, key).hint("shuffle_replicate_nl"))
    return sides[0].join(sides[1], condition) if condition is not None else sides[0].crossJoin(sides[1])
