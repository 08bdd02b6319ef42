"""Where patterns match in a text, with Spark's own functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string,before:string>>"
#: Lengths summed in one go; the sums of such blocks are then summed again.
BLOCK = 256


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(numbers: Column) -> Column:
    """The sums of the first 1, 2, 3 ... elements of an ARRAY<INT> without NULLs."""

    def totals(xs: Column) -> Column:
        return F.aggregate(xs, F.array().cast("array<int>"),
                           lambda done, x: F.concat(done, F.array(x + F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)))))

    def summed(xs: Column) -> Column:
        return F.aggregate(xs, F.lit(0), lambda a, b: a + b)

    def joined(blocks: Column) -> Column:
        ends = totals(F.transform(blocks, summed))
        return bind(ends, lambda ends: F.flatten(F.transform(blocks, lambda xs, i: F.transform(
            totals(xs), lambda x: x + F.get(ends, i) - summed(xs)))))

    cuts = F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / BLOCK).cast("int"))
    return bind(F.transform(cuts, lambda i: F.slice(numbers, i * BLOCK + 1, F.lit(BLOCK))), joined)


def pattern_spans(text: Column, pattern: str, group: int = 0, before: int = 0) -> Column:
    """Every leftmost, non-overlapping match of a Java pattern in a non-NULL text, as :data:`SPANS`.

    ``start`` and ``end`` (exclusive) count code points. ``value`` is the text
    of ``group``, ``before`` the last so many characters since the match before.
    The pattern may not match the empty text.
    """

    def located(found: Column) -> Column:
        gaps = F.split(text, pattern)
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found

        def spans(parts: Column) -> Column:
            steps = F.zip_with(parts["gaps"], found, lambda g, m: F.length(g) + F.coalesce(F.length(m), F.lit(0)))
            return bind(running_totals(steps), lambda ends: F.transform(found, lambda m, i: F.struct(
                (F.get(ends, i) - F.length(m)).cast("int").alias("start"),
                F.get(ends, i).cast("int").alias("end"),
                F.get(parts["values"], i).alias("value"),
                (F.right(F.get(parts["gaps"], i), F.lit(before)) if before else F.lit("")).alias("before"),
            )))

        return F.when(F.size(found) > 0, bind(F.struct(gaps.alias("gaps"), values.alias("values")), spans)).otherwise(
            F.array().cast(SPANS))

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def merge_kinds(kinds: dict[str, Column]) -> Column:
    """Spans of several kinds in one array ``(start, place, end, kind)``, by start and then the kinds' order."""

    def named(place: int, kind: str) -> Callable[[Column], Column]:
        return lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind"))

    return F.sort_array(F.flatten(F.array(*[
        F.transform(spans, named(place, kind)) for place, (kind, spans) in enumerate(kinds.items())])))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
