"""Personal data in texts, and the terms that give away whom it belongs to.

Patterns find e-mail and network addresses, card and phone numbers.  Each distinct value is an
entity to protect.  Terms that stand near an entity may identify it as well as the value does
(a nickname beside an address).  How much a term discloses is estimated from the corpus: the
share of the texts holding the term in which it stands beside the entity, and by how many bits
that exceeds the entity's share of all documents.  Copies of a text with either count once.  Terms above both thresholds are treated
as personal data wherever they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialrank.llm.spans import Rule, find_spans, no_spans
from socialrank.llm.words import settled


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_address(match: Column) -> Column:
    def small(part: Column) -> Column:
        bare = F.regexp_replace(part, "^0+", "")
        return (F.char_length(bare) <= 3) & (F.coalesce(bare.try_cast("int"), F.lit(0)) <= 255)

    return F.forall(F.split(match, r"\."), small)


def _is_card(match: Column) -> Column:
    """14 to 19 digits whose Luhn sum, with every second digit from the right doubled, ends in 0."""
    backwards = F.split(F.reverse(_digits(match)), "")

    def weigh(digit: Column, i: Column) -> Column:
        value = digit.try_cast("int")
        return F.when(i % 2 == 0, value).otherwise(value * 2 - F.when(value > 4, 9).otherwise(0))

    luhn = F.aggregate(F.transform(backwards, weigh), F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return F.char_length(_digits(match)).between(14, 19) & (luhn % 10 == 0)


def _is_phone(match: Column) -> Column:
    return F.char_length(_digits(match)).between(10, 15)


#: Possessive repeats and the guard before an address keep long runs from being tried again and again.
RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
        hint="@",
    ),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_address),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, hint="+"),
)

#: A term: a whole word of letters, marks and digits.
TERM = r"[\p{L}\p{M}\p{Nd}]++"

#: Up to so many disclosing terms are looked up in place; more are joined by a shuffle of terms and texts.
SENT_TERMS = 20_000

#: Hashes of up to so many copied texts are sent to every task; more are joined by a shuffle.
SENT_COPIES = 500_000

#: Characters on either side of an entity in which terms count as standing near it.
NEAR = 60


def _spans(text: Column, rules: tuple[Rule, ...]) -> Column:
    return F.sort_array(F.flatten(F.array(*[find_spans(text, rule, n) for n, rule in enumerate(rules)])))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _holders(docs: DataFrame) -> DataFrame:
    """How many different texts of ``docs`` hold each term (term, held)."""
    docs = docs.select("text", F.xxhash64("text").alias("which"))
    texts = settled(docs.groupBy("which").agg(F.count(F.lit(1)).alias("copies")))
    copies = texts.where("copies > 1")
    copied = copies.count()
    if copied:
        docs = docs.join(F.broadcast(copies) if copied <= SENT_COPIES else copies, "which", "left")
    else:
        docs = docs.withColumn("copies", F.lit(1))
    # the shares of all copies of a text add up to one
    terms = docs.select(F.explode(_terms(F.col("text"))).alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("share"))
    return terms.groupBy("term").agg(F.round(F.sum("share")).alias("held"))


def disclosing_terms(
    found: DataFrame, docs: DataFrame, min_contexts: int, min_share: float, min_bits: float
) -> DataFrame:
    """Terms that reveal an entity, from texts with their ``spans`` and all ``docs``.

    A term needs ``min_contexts`` different surroundings beside the entity.  Copies of a text neither
    add to the evidence nor take from it.
    """
    mention = found.select("text", F.xxhash64("text").alias("which"), F.explode("spans").alias("span"))
    start, end = F.col("span.start").cast("int"), F.col("span.end").cast("int")
    left = F.substring("text", F.greatest(start - NEAR, F.lit(0)) + 1, F.least(start, F.lit(NEAR)))
    right = F.substring("text", end + 1, F.lit(NEAR))
    near = mention.select(
        "which",
        F.lower(F.substring("text", start + 1, end - start)).alias("entity"),
        # a word cut at either end is not a term
        F.when(start > NEAR, F.regexp_replace(left, f"^{TERM}", "")).otherwise(left).alias("left"),
        F.when(F.char_length("text") > end + NEAR, F.regexp_replace(right, f"{TERM}$", "")).otherwise(right).alias("right"),
    )
    near = near.withColumn("context", F.xxhash64("left", "right"))
    pairs = near.select("which", "entity", "context", F.explode(_terms(F.concat_ws(" ", "left", "right"))).alias("term"))
    evidence = pairs.groupBy("term", "entity").agg(
        F.count_distinct("context").alias("contexts"), F.count_distinct("which").alias("together")
    )
    evidence = settled(evidence.where(F.col("contexts") >= min_contexts))
    if evidence.isEmpty():
        return evidence.select("term")
    held = _holders(docs)
    entities = near.groupBy("entity").agg(F.count_distinct("which").alias("mentioned"))
    share = F.least(F.col("together") / F.col("held"), F.lit(1.0))
    bits = F.log2(share * docs.count() / F.col("mentioned"))
    judged = evidence.join(held, "term").join(entities, "entity")
    return judged.where((share >= min_share) & (bits >= min_bits)).select("term").distinct()


def find_personal_data(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    min_contexts: int = 3,
    min_share: float = 0.5,
    min_bits: float = 3.0,
) -> DataFrame:
    """Personal data in each text of ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per input row: doc_id, text and spans (start, place, end, kind), ordered by start
    and then by rule; spans of disclosing terms have the kind ``term``.  A null text counts as
    empty.  ``spans.redacted`` replaces the spans in the text.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = docs.withColumn("spans", _spans(F.col("text"), rules))
    terms = settled(disclosing_terms(found, docs, min_contexts, min_share, min_bits))
    number = terms.count()
    if not number:
        return found
    if number <= SENT_TERMS:
        known = [row["term"] for row in terms.collect()]

        def discloses(word: Column) -> Column:
            return F.lower(word).isin(known)

        rule = Rule("term", TERM, discloses)
        some = F.exists(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)), discloses)
        more = F.when(some, find_spans(F.col("text"), rule, len(rules))).otherwise(no_spans())
        return found.select("doc_id", "text", F.sort_array(F.concat("spans", more)).alias("spans"))
    holding = docs.select("doc_id", F.explode(_terms(F.col("text"))).alias("term")).join(terms, "term")
    holding = holding.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("term").alias("terms"))
    rule = Rule("term", TERM, lambda word: F.array_contains("terms", F.lower(word)))
    more = F.when(F.col("terms").isNotNull(), find_spans(F.col("text"), rule, len(rules))).otherwise(no_spans())
    return found.join(holding, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(
        "doc_id", "text", F.sort_array(F.concat("spans", more)).alias("spans")
    )
