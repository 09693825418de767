"""A compact, exact learned index that maps the rank of a text boundary to its offset.

Offsets are approximated by a piecewise linear function with bounded error, as in the FITing-Tree
(Galakatos et al., 2019). Each prediction's residual is stored in one byte, so lookups are exact.
Slopes are fixed-point integers, so Python and the JVM produce identical results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

INDEX_TYPE = (
    "struct<segments: array<struct<rank: int, offset: int, slope: long>>,"
    " residuals: array<tinyint>>"
)
MAX_ERROR = 127

_FRACTION_BITS = 20


class Segment(NamedTuple):
    """A linear segment that passes exactly through its first boundary."""

    rank: int
    offset: int
    slope: int

    def predict(self, rank: int) -> int:
        return self.offset + ((rank - self.rank) * self.slope >> _FRACTION_BITS)


def fit_index(
    offsets: Sequence[int], max_error: int = MAX_ERROR
) -> tuple[list[Segment], list[int]]:
    """Fit segments to ascending offsets and return them with each offset's residual."""
    segments = list(_fit_segments(offsets, max_error))
    spans = pairwise([*(segment.rank for segment in segments), len(offsets)])
    residuals = [
        offsets[rank] - segment.predict(rank)
        for segment, span in zip(segments, spans)
        for rank in range(*span)
    ]
    return segments, residuals


def _fit_segments(offsets: Sequence[int], max_error: int) -> Iterator[Segment]:
    """Greedily extend each segment until no slope keeps all its offsets within `max_error`."""
    start = 0
    while start < len(offsets):
        end, min_slope, max_slope = start + 1, 0, math.inf
        while end < len(offsets):
            run = end - start
            rise = offsets[end] - offsets[start]
            low = max(min_slope, -((max_error - rise << _FRACTION_BITS) // run))
            high = min(max_slope, (rise + max_error << _FRACTION_BITS) // run)
            if low > high:
                break
            end, min_slope, max_slope = end + 1, low, high
        yield Segment(
            start,
            offsets[start],
            0 if end == start + 1 else (min_slope + max_slope) // 2,
        )
        start = end


def unit_count(index: Column) -> Column:
    """Return the number of text units between the indexed boundaries."""
    return (F.size(index["residuals"]) - 1).cast("long")


def offset_at(index: Column, rank: Column) -> Column:
    """Return the offset of the boundary at `rank`: its segment's prediction plus its residual."""
    segment = F.element_at(F.filter(index["segments"], lambda s: s["rank"] <= rank), -1)
    delta = F.shiftright((rank - segment["rank"]) * segment["slope"], _FRACTION_BITS)
    return segment["offset"] + delta + F.get(index["residuals"], rank.cast("int"))
