"""Places in a text that match a pattern, as column expressions.

A span is (start, place, end, kind): code points with the end exclusive, and the kind's place in the
list of rules.  Sorted as they are, spans are in the order of their starts and then of the rules.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:bigint,place:int,end:bigint,kind:string>>"

#: Matches that are placed together.  Each one copies the list so far, so it is kept short.
BLOCK = 256


def _always(_: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` (leftmost, not overlapping) whose group ``group`` passes ``holds``.

    ``hint`` is a string that every match holds, by which most texts can be skipped.
    """

    kind: str
    pattern: str
    holds: Callable[[Column], Column] = _always
    group: int = 0
    hint: str = ""


def no_spans() -> Column:
    return F.expr(f"cast(array() as {SPANS})")


def find_spans(text: Column, rule: Rule, place: int) -> Column:
    """Spans of ``rule`` in ``text``.

    The text between matches and the matches themselves alternate, so their lengths add up to
    the positions.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
    )

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.char_length(item["gap"])
        end = start + F.coalesce(F.char_length(item["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind")
        )
        good = item["match"].isNotNull() & rule.holds(item["part"])
        spans = F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans")).cast(f"struct<at:bigint,spans:{SPANS}>")

    def placed(parts: Column) -> Column:
        def block(state: Column, number: Column) -> Column:
            return F.aggregate(
                F.slice(parts, number * BLOCK + 1, F.lit(BLOCK)),
                F.struct(state["at"].alias("at"), no_spans().alias("spans")),
                step,
                lambda s: F.struct(s["at"].alias("at"), F.concat(state["blocks"], F.array(s["spans"])).alias("blocks")),
            )

        numbers = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int"))
        start = F.expr(f"named_struct('at', 0L, 'blocks', cast(array() as array<{SPANS}>))")
        return F.aggregate(numbers, start, block, lambda s: F.flatten(s["blocks"]))

    # as the element of an array, the parts are found once and not again for each block
    found = F.transform(F.array(parts), placed)[0]
    return F.when(F.contains(text, F.lit(rule.hint)) & F.regexp_like(text, pattern), found).otherwise(no_spans())


def listed(spans: Column, kinds: Sequence[str] | None = None) -> Column:
    """``kind:start:end`` of the spans (of ``kinds`` if given) in order, joined by commas."""
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(list(kinds)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first counts."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        longer = F.struct(
            span["end"].alias("at"), F.concat(state["out"], gap, F.lit("["), span["kind"], F.lit("]")).alias("out")
        )
        return F.when(span["start"] >= state["at"], longer).otherwise(state)

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, (state["at"] + 1).cast("int"), F.char_length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, F.expr("named_struct('at', 0L, 'out', '')"), step, finish)
    )
