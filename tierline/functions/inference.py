"""Column types inferred from text, the same in whatever order and portions the values come.

What is known of a column is the set of types that some value of it does not
fit, kept as bits. Sets of different portions merge by ``OR``, so types only ever
widen, and the order of the merges does not matter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Types tried for a column, the preferred one first, and what their values look like.
# Text that Spark would also cast, such as a padded number, is text.
FORMS = {
    "bigint": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z",
    "timestamp": r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d([.]\d+)?(Z|[+-]\d\d(:?\d\d)?)?\z",
}
ANY_TEXT = "string"


def fits(value: Column, data_type: str) -> Column:
    """Whether a text value can be stored as ``data_type``, one of ``FORMS``."""
    return value.rlike(FORMS[data_type]) & value.try_cast(data_type).isNotNull()


def misfits(value: Column) -> Column:
    """The types that a value does not fit, as bits in the order of ``FORMS``; NULL for a NULL value."""
    bits = [F.when(fits(value, t), 0).otherwise(1 << i) for i, t in enumerate(FORMS)]
    return F.when(value.isNotNull(), sum(bits[1:], bits[0]))


def all_misfits(value: Column) -> Column:
    """Aggregate: the types that some value does not fit; NULL without any value."""
    return F.bit_or(misfits(value))


def merged(*known: int | None) -> int | None:
    """What several portions of a column tell together."""
    some = [k for k in known if k is not None]
    out = 0 if some else None
    for k in some:
        out |= k
    return out


def inferred_type(known: int | None) -> str:
    """The first type that all values fit; text when none does, or without values."""
    if known is None:
        return ANY_TEXT
    return next((t for i, t in enumerate(FORMS) if not known >> i & 1), ANY_TEXT)


def inferred_type_column(known: Column) -> Column:
    """``inferred_type`` of a column of merged misfits."""
    out = F.lit(ANY_TEXT)
    for i, t in reversed(list(enumerate(FORMS))):
        out = F.when(known.bitwiseAND(F.lit(1 << i)) == 0, t).otherwise(out)
    return F.when(known.isNull(), ANY_TEXT).otherwise(out)


def canonical_order(names: Iterable[str], declared: Iterable[str]) -> list[str]:
    """Declared columns in their own order, then the others by name, whatever order they were seen in."""
    names, place = list(names), {n.lower(): i for i, n in enumerate(declared)}
    return sorted(names, key=lambda n: (place.get(n.lower(), len(place)), n.lower()))
