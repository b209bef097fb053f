"""Places of secrets and personal data, and shared lines, against plain loops over texts made up here."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from socialrank.llm.line_dedup import drop_shared_lines
from socialrank.llm.pii import find_personal_data
from socialrank.llm.secrets import find_secrets
from socialrank.llm.spans import Rule, find_spans, listed


def _luhn(text):
    digits = [int(c) for c in text if c.isdigit()]
    total = sum(sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits)))
    return 14 <= len(digits) <= 19 and total % 10 == 0


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: max(map(int, m.split("."))) <= 255),
    ("card", r"[0-9](?:[ -]?[0-9])+", _luhn),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= sum(c.isdigit() for c in m) <= 15),
]
SECRETS = [
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m) >= 16),
    ("hex", r"[0-9a-f]+", lambda m: len(m) >= 32),
]


def _plain(text, rules):
    found = []
    for place, (kind, pattern, holds) in enumerate(rules):
        found += [(m.start(), place, m.end(), kind) for m in re.finditer(pattern, text) if holds(m[0])]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_places_equal_a_plain_search_also_where_kinds_begin_together(spark):
    rng = random.Random(11)
    # addresses, numbers and keys are made up
    parts = ["4111-1111-1111-1111", "@host.example", "1.2.3.4", "+1 (555) 010-9999", "5500 0000 0000 0004", ".", " ", "-", "é", "7", "+",
             "AKIA" + "Q1" * 6, "0a" * 16, "f", "Z", "a@b.c", "300.1.1.1", "\n"]
    texts = ["4111-1111-1111-1111@host.example"] + ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for find, rules in ((find_personal_data, PERSONAL), (find_secrets, SECRETS)):
        kinds = [kind for kind, *_ in rules]
        for row in find(docs).select("doc_id", listed(F.col("spans"), kinds).alias("at")).collect():
            assert row["at"] == _plain(texts[row["doc_id"]], rules), texts[row["doc_id"]]


def test_many_matches_in_one_text_are_all_placed(spark):
    text = "é ".join(map(str, range(30_000)))
    found = spark.createDataFrame([(text,)], "text string").select(find_spans(F.col("text"), Rule("n", "[0-9]+"), 0).alias("s")).first()["s"]
    assert [(s.start, s.end) for s in found] == [m.span() for m in re.finditer("[0-9]+", text)]


def test_rows_that_repeat_an_id_lose_only_their_own_lines(spark):
    shared = "this line stands in several texts"
    rows = [(1, f"{shared}\nx"), (1, "ONLY HERE, MUST STAY\ny"), (1, f"{shared}\nx"), (2, shared), (3, f"z\n{shared}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as keep", "2 as text_hash", "3 as row")
    got = sorted((r.doc_id, r.text, r.n_dropped, r.keep, r.text_hash, r.row) for r in drop_shared_lines(docs).collect())
    assert got == [(i, t, n, 1, 2, 3) for i, t, n in [(1, "ONLY HERE, MUST STAY\ny", 0), (1, "x", 1), (1, "x", 1), (2, "", 1), (3, f"z\n{shared}", 0)]]


def test_lines_kept_equal_a_plain_pass(spark):
    rng = random.Random(12)
    lines = [f"{'Line' if i % 2 else ' line'} number {i // 2} that is long enough\t" for i in range(40)] + ["short", "", "É" * 25]
    docs = [(i, None if i == 7 else "\n".join(rng.choices(lines, k=rng.choice([1, 5, 150])))) for i in range(60)]
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    want = {}
    for i, text in docs:
        kept = [x for x in (text or "").split("\n") if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        want[i] = hashlib.sha256("\n".join(kept).encode()).hexdigest()
    got = drop_shared_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.sha for r in got.select("doc_id", F.sha2("text", 256).alias("sha")).collect()} == want
