"""Column functions for drug (BNF) codes, organisation codes and postcodes.

A BNF presentation code has 15 characters; its prefixes of 2, 4, 6, 7, 9 and 11
characters name the chapter, section, paragraph, subparagraph, chemical and
product.  Characters 10 and 11 equal ``AA`` for a generic presentation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Prefix lengths of the BNF hierarchy levels.
LEVEL_WIDTHS = {"chapter": 2, "section": 4, "para": 6, "subpara": 7, "chemical": 9, "product": 11,
                "presentation": 15}

#: A generic presentation: 15 letters or digits with 'AA' in characters 10 and 11.
GENERIC_PATTERN = r"^[A-Za-z0-9]{9}AA[A-Za-z0-9]{4}$"


def clean_code(c: Column | str) -> Column:
    """Trim surrounding spaces and upper-case an organisation or drug code."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def code_level(c: Column | str, level: str) -> Column:
    """The prefix of a code for one hierarchy level; shorter codes give what they hold."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring(col, 1, LEVEL_WIDTHS[level])


def is_generic(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(GENERIC_PATTERN), F.lit(False))


def starts_with_any(c: Column | str, prefixes: Iterable[str]) -> Column:
    """True when the code starts with one of the prefixes.

    Repeated or overlapping prefixes are folded away, so a row is matched once
    however many prefixes it meets; each test pushes into Parquet as a
    ``StringStartsWith`` filter when applied to a scanned column.
    """
    col = F.col(c) if isinstance(c, str) else c
    distinct = sorted(set(prefixes))
    # A prefix that extends another adds nothing to the OR.
    kept = [p for p in distinct if not any(p != q and p.startswith(q) for q in distinct)]
    if not kept:
        return F.lit(False)
    cond = None
    for p in kept:
        term = col.startswith(p)
        cond = term if cond is None else (cond | term)
    return cond


def clean_postcode(c: Column | str) -> Column:
    """Upper-case a postcode and remove all white space, so spellings compare equal."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.upper(col), r"\s", "")
