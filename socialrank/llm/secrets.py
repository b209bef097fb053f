"""Secrets in texts, found by patterns behind a trigram index.

Each pattern is turned into a Boolean query over trigrams that every match must hold: a list of
alternatives, each a set of trigrams.  The index lists, for the trigrams that some pattern asks
for, the documents that hold them.  Intersecting these lists gives the documents on which a
pattern has to be run.  A pattern without any mandatory trigram is run on all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialrank.llm.spans import Rule, find_spans, no_spans


def _at_least(chars: int):
    return lambda part: F.char_length(part) >= chars


#: The kinds of secrets looked for, in the order in which spans with the same start are listed.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        _at_least(8),
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", _at_least(16)),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)

#: A part of a pattern that can match more than this many strings counts as open.
MOST_STRINGS = 64


def _strings(node: tuple) -> list[str] | None:
    """All strings that a parsed piece of a pattern can match, lower-cased; None if too many."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return [chr(value).lower()]
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return sorted({chr(v).lower() for _, v in value})
    if kind == "SUBPATTERN":
        return _all_strings(value[-1])
    if kind == "BRANCH":
        found = [_all_strings(branch) for branch in value[1]]
        return None if None in found else sorted({s for branch in found for s in branch})
    if kind == "MAX_REPEAT" and value[1] is not None and int(value[1]) <= 8:
        once = _all_strings(value[2])
        if once is None or len(once) ** int(value[1]) > MOST_STRINGS:
            return None
        return sorted({"".join(p) for n in range(value[0], int(value[1]) + 1) for p in product(once, repeat=n)})
    return None


def _all_strings(nodes: Iterable[tuple]) -> list[str] | None:
    whole = [""]
    for node in nodes:
        more = _strings(node)
        if more is None or len(whole) * len(more) > MOST_STRINGS:
            return None
        whole = [a + b for a in whole for b in more]
    return whole


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of which every match of ``pattern`` holds one, each with all its trigrams.

    Comes from the stretch of the pattern that can only match a few strings, the longest such.
    Empty when no stretch demands a trigram.  Trigrams are in lower case.
    """
    stretches, now = [], [""]
    for node in [*re._parser.parse(pattern), None]:
        more = _strings(node) if node else None
        if more is None or len(now) * len(more) > MOST_STRINGS:
            stretches.append(now)
            now = more or [""]
        else:
            now = [a + b for a in now for b in more]
    best = max([*stretches, now], key=lambda strings: min(map(len, strings)))
    if min(map(len, best)) < 3:
        return []
    found = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in best}
    return sorted((x for x in found if not any(other < x for other in found)), key=sorted)


def trigram_index(docs: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Postings (trigram, doc_id) of those ``trigrams`` over the lower-cased texts of ``docs``."""
    low = docs.select("doc_id", F.lower("text").alias("low"))
    held = F.filter(F.array(*map(F.lit, sorted(trigrams))), lambda t: F.contains(F.col("low"), t))
    return low.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """For each document that may hold a match of an indexed rule: doc_id and the kinds."""
    spark = docs.sparkSession
    asked = [
        (t, rule.kind, n, len(together))
        for rule in rules
        for n, together in enumerate(trigram_query(rule.pattern))
        for t in together
    ]
    query = spark.createDataFrame(asked, "trigram string, kind string, alternative int, needed int")
    postings = trigram_index(docs, {t for t, *_ in asked})
    together = postings.join(F.broadcast(query), "trigram").groupBy("doc_id", "kind", "alternative")
    full = together.agg(F.count_distinct("trigram").alias("held"), F.first("needed").alias("needed"))
    return full.where("held = needed").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets in each text of ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per input row: doc_id, text and spans (start, place, end, kind), ordered by start and
    then by rule.  A null text counts as empty.  Rows with the same or no doc_id are each searched
    on their own.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    if indexed:
        kinds = candidates(docs, indexed).withColumnRenamed("doc_id", "_doc")
        docs = docs.join(kinds, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")

    def spans(place: int, rule: Rule) -> Column:
        found = find_spans(F.col("text"), rule, place)
        if rule not in indexed:
            return found
        return F.when(F.array_contains("kinds", rule.kind), found).otherwise(no_spans())

    every = F.flatten(F.array(*[spans(n, rule) for n, rule in enumerate(rules)]))
    return docs.select("doc_id", "text", F.sort_array(every).alias("spans"))
