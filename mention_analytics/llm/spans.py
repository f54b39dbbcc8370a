"""Places of pattern matches in text, from SQL functions alone.

Work grows with the length of the text, however many matches it has: arrays are built in parts, never by
adding to a long one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements of an array whose running sum is built one by one.
PART = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _sums(steps: Column, first: Column) -> Column:
    begin = F.struct(first.alias("at"), F.array().cast("array<int>").alias("all"))
    return F.aggregate(steps, begin, lambda s, n: F.struct(
        (s["at"] + n).alias("at"), F.concat(s["all"], F.array(s["at"])).alias("all")), lambda s: s["all"])


def sums_before(steps: Column) -> Column:
    """For each integer of an array, the sum of those before it."""
    def parts(all_steps: Column) -> Column:
        last = F.floor((F.size(all_steps) - 1) / PART).cast("int")
        return F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                           lambda i: F.slice(all_steps, i * PART + 1, F.lit(PART)))

    total = lambda part: F.aggregate(part, F.lit(0), lambda s, n: s + n)
    return let(let(steps, parts), lambda p: F.flatten(F.zip_with(p, _sums(F.transform(p, total), F.lit(0)), _sums)))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """``(start, end, value, gap)`` of every leftmost match that does not overlap an earlier one.

    Offsets count code points; ``value`` is the group's text and ``gap`` the text since the match before.
    Gaps and matches alternate, so their lengths give the offsets.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    size = lambda piece: F.length(piece["gap"]) + F.coalesce(F.length(piece["whole"]), F.lit(0))

    def place(piece: Column, at: Column) -> Column:
        start = at + F.length(piece["gap"])
        return F.struct(start.alias("start"), (start + F.length(piece["whole"])).alias("end"),
                        piece["value"].alias("value"), piece["gap"].alias("gap"))

    found = let(pieces, lambda p: F.zip_with(p, sums_before(F.transform(p, size)), place))
    none = F.array().cast("array<struct<start:int,end:int,value:string,gap:string>>")
    return F.when(text.rlike(pattern), F.filter(found, lambda m: m["value"].isNotNull())).otherwise(none)
