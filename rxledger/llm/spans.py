"""Spans found in texts: array<struct<kind, start, end>>, in code points, end exclusive."""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: int, end: int>>"

#: A span in Python: kind, start, end.
Span = tuple[str, int, int]


def of_kinds(spans: Column | str, kinds: tuple[str, ...]) -> Column:
    """The spans of the given kinds, in their order."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def as_text(spans: Column | str) -> Column:
    """``kind:start:end`` of each span, comma-joined; empty for no span."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


class Covered:
    """The places of a text that spans lie over, as ranges in order that don't overlap."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(s[1:] for s in spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touches(self, span: Span) -> bool:
        """Whether a span overlaps any of the places."""
        at = bisect_right(self.ends, span[1])
        return at < len(self.ends) and self.starts[at] < span[2]
