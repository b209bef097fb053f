"""Each operator against a plain version or an exact round trip, on small rows made up here."""

import hashlib
import os
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from socialrank.llm import pii
from socialrank.llm.class_model import exchange_classes, fit_class_model, score_texts
from socialrank.llm.decontamination import common_words, find_leaks
from socialrank.llm.language import fit_languages, identify_languages
from socialrank.llm.line_dedup import drop_shared_lines
from socialrank.llm.near_duplicates import components, near_duplicates
from socialrank.llm.pieces import encode_texts
from socialrank.llm.pii import find_personal_data
from socialrank.llm.quality import judge_quality
from socialrank.llm.secrets import find_secrets, trigram_query
from socialrank.llm.sharding import permute, shuffle_into_shards, unpermute
from socialrank.llm.spans import listed, redacted

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

#: Made-up documents: nulls, blanks, ties, repeated rows, one long text, and columns named like results.
ODD = [
    (1, None, None),
    (2, "", "en"),
    (3, " \n\t ", "en"),
    (4, "one two three four five six seven", "en"),
    (4, "one two three four five six seven", "en"),
    (5, "ONE two three four five six seven", None),
    (None, "no id stands by this text", "en"),
    (6, "x" * 200_000, "de"),
    (7, "é ▁ 日本語 😀 1.2.3.4", "fr"),
]


@pytest.fixture(scope="module")
def odd(spark):
    frame = spark.createDataFrame(ODD, "doc_id long, text string, lang string")
    return frame.withColumns({c: F.lit("extra") for c in ("kept", "shard", "spans", "n", "word", "component_id")})


OPERATORS = {
    "near": near_duplicates,
    "shards": lambda d: shuffle_into_shards(d, 4),
    "lines": drop_shared_lines,
    "secrets": find_secrets,
    "personal": find_personal_data,
    "quality": judge_quality,
    "language": lambda d: identify_languages(d, fit_languages(d)),
    "classes": lambda d: score_texts(d, fit_class_model(d)),
    "pieces": lambda d: encode_texts(d, MODEL),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables_give_a_row_each(name, odd):
    got = OPERATORS[name](odd).toPandas()
    assert len(got) == len(ODD)
    assert sorted(got["doc_id"].dropna()) == sorted(d for d, *_ in ODD if d is not None)
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_near_copies_join_over_chains(spark):
    words = [f"w{i}" for i in range(200)]
    texts = {9: words, 3: [*words[:-2], "a", "b"], 5: [*words[4:-2], "a", "b"], 7: words[:100], 8: [w.upper() for w in words]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(docs, "0.96").collect()}
    assert got == {9: (3, False), 3: (3, True), 5: (3, False), 7: (7, True), 8: (3, False)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 120)}


def test_permutation_is_one_to_one_and_can_be_undone():
    for rows in (1, 2, 5, 1000, 4097):
        places = permute(np.arange(rows), rows, 3)
        assert sorted(places) == list(range(rows))
        assert (unpermute(places, rows, 3) == np.arange(rows)).all()
    assert (permute(np.arange(1000), 1000, 3) != permute(np.arange(1000), 1000, 4)).any()


def test_shared_lines_stay_in_the_last_holder(spark):
    shared = "This line stands in several texts."
    rows = [(1, f"a\n {shared.upper()}\nb"), (2, f"{shared}\n{shared}"), (3, f"{shared}\nc\n{shared}"), (4, "a\nb")]
    got = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == {
        1: ("a\nb", 3, 1), 2: ("", 2, 2), 3: (f"{shared}\nc\n{shared}", 3, 0), 4: ("a\nb", 2, 0)}


def test_secrets_and_trigram_queries(spark):
    assert trigram_query("AKIA[A-Z0-9]+") == [frozenset({"aki", "kia"})]
    assert trigram_query("[0-9a-f]{32,}") == []
    # the secrets here are made up
    text = f'é Password: "hunter2hunter2" token=short AKIA{"A1" * 8} {hashlib.md5(b"x").hexdigest()}'
    row = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).select(
        listed(F.col("spans")).alias("at"), redacted(F.col("text"), F.col("spans")).alias("out")).first()
    kinds = [x.split(":") for x in row["at"].split(",")]
    assert [text[int(a) : int(b)] for _, a, b in kinds] == ['Password: "hunter2hunter2', f'AKIA{"A1" * 8}', text[-32:]]
    assert row["out"] == 'é [assign]" token=short [access] [hex]'


@pytest.mark.parametrize("looked_up", [0, 20_000])
def test_terms_that_stand_beside_one_address_disclose_it(spark, monkeypatch, looked_up):
    monkeypatch.setattr(pii, "SENT_TERMS", looked_up)
    # names and addresses are made up
    rows = [(i, f"text number {'abcdefghij'[i] * 5} by zorblax at z@mail.example says {'klmnopqrst'[i] * 6}") for i in range(6)]
    rows += [(10 + i, f"other text number says {'abcdefghij'[i % 10] * 7}") for i in range(90)] + [(200, "who is Zorblax")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r["at"] for r in got.select("doc_id", listed(F.col("spans")).alias("at")).collect()}
    assert got[200] == "term:7:14"
    assert not any(got[10 + i] for i in range(90))


@pytest.mark.parametrize("sent", [0, 500_000])
def test_copies_of_a_text_hide_no_disclosing_term(spark, monkeypatch, sent):
    monkeypatch.setattr(pii, "SENT_COPIES", sent)
    # names and addresses are made up
    rows = [f"{'abcdefghij'[i] * 5} by zorblax at z@mail.example says {'klmnopqrst'[i] * 6}" for i in range(10)]
    rows += ["again zorblax at z@mail.example"] * 40 + [f"other text {'abcdefghij'[i % 10] * (7 + i // 10)}" for i in range(150)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*rows, "who is Zorblax"])], "doc_id long, text string")
    got = find_personal_data(docs).where("text = 'who is Zorblax'").select(listed(F.col("spans")).alias("at")).first()
    assert got["at"] == "term:7:14"


def test_short_names_and_names_with_digits_disclose(spark):
    # names and addresses are made up
    rows = [f"{'abcdefghij'[i] * 5} of kim x77 at z@mail.example or Ana" for i in range(6)]
    rows += [f"text of one at {'abcdefghij'[i % 10] * (7 + i // 10)}" for i in range(90)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*rows, "Kim of x77 at ana"])], "doc_id long, text string")
    got = find_personal_data(docs).where("doc_id = 96").select(listed(F.col("spans")).alias("at")).first()
    assert got["at"] == "term:0:3,term:7:10,term:14:17"


def test_common_words_and_leaks(spark):
    assert common_words(np.array([1, 2, 3, 2]), np.array([2, 9, 3, 1, 2])) == 3
    rng = np.random.default_rng(0)
    words = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(3000)]
    texts = [" ".join(rng.choice(words, 150)) for _ in range(60)]
    item = " ".join(rng.choice(words, 30))
    texts[7] = texts[7][:400] + " " + item.upper().replace(" ", ", ") + " " + texts[7][400:]
    changed = item.split()
    changed[3:28:6] = ["other"] * 5
    texts[9] += " " + " ".join(changed)
    docs = spark.createDataFrame(list(enumerate(texts)) + [(98, None), (99, "")], "doc_id long, text string")
    items = spark.createDataFrame([(0, item), (1, None), (2, " ".join(rng.choice(words, 30)))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.common for r in find_leaks(docs, items).collect()}
    assert set(got) == {(7, 0), (9, 0)} and got[7, 0] == 1 and got[9, 0] >= 0.8
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_of_items_much_longer_than_a_passage(spark):
    rng = np.random.default_rng(3)
    odds = 1 / np.arange(1, 20_001)
    words = np.array([f"w{i}" for i in range(20_000)])

    def write(n):
        return " ".join(rng.choice(words, n, p=odds / odds.sum()))

    texts, items = [write(600) for _ in range(150)], [write(n) for n in (250, 400, 700) for _ in range(10)]
    for i, item in enumerate(items):
        texts[i] += " " + item + " " + write(100)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.common for r in got} == {(i, i): 1 for i in range(30)}


def test_leaks_of_short_reworded_items(spark):
    rng = np.random.default_rng(4)
    odds = 1 / np.arange(1, 20_001)
    words = np.array([f"w{i}" for i in range(20_000)])

    def write(n):
        return rng.choice(words, n, p=odds / odds.sum()).tolist()

    items = [write(8) for _ in range(2000)]
    texts = [write(300) for _ in range(400)]
    for i, text in enumerate(texts):
        changed = list(items[i])
        for k in rng.choice(8, 2, replace=False):
            changed[k] = "other"
        text[150:150] = changed
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, frame).collect()}
    assert sum((i, i) in got for i in range(400)) >= 380


def test_pieces_equal_the_library_and_decode(spark):
    texts = ["", " ", "a  b\nc\t", "aaaaaaaaaaaaaaa", "Ｆｕｌｌ ﬁ 😀", "if (x): {return [1, 2]}\r\n", "naïve café — déjà vu...", "x" * 3000]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), MODEL).collect()
    assert {r.doc_id: list(r.pieces) for r in got} == {i: library.encode(t) for i, t in enumerate(texts)}
    assert all(r.restored for r in got)


def test_exchange_separates_words_that_follow_each_other():
    """Words 0-2 and 3-7 take turns, so two classes suffice; the last row is for all other words."""
    table = np.zeros((9, 9))
    table[:3, 3:8] = 50
    table[3:8, :3] = 50
    own = exchange_classes(table, classes=3)
    assert len(set(own[:3])) == 1 and len(set(own[3:8])) == 1 and own[0] != own[4] and own[8] == 2


def test_words_of_two_languages_and_classes(spark):
    rng = np.random.default_rng(1)
    words = {"en": ["the", "with", "that", "house", "what"], "de": ["der", "und", "nicht", "haus", "schon"]}
    rows = [(i, " ".join(rng.choice(words[lang], 40)), lang) for i in range(60) for lang in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame([*rows, (98, "12 34", "en"), (99, "ωψχ ξζθ φγδ" * 20, None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(docs, fit_languages(docs.where("doc_id < 40"))).collect()}
    assert all(got[i].lang_pred == lang and not got[i].rejected for i, _, lang in rows)
    assert got[98].lang_pred == "und" and got[99].rejected
    scored = score_texts(docs, fit_class_model(docs.where("doc_id < 40"))).where("doc_id between 40 and 59").agg(
        F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert scored[0] > scored[1] + 50 and scored[2] == 20 * 41


def test_a_few_wrong_labels_leave_other_languages_rejected(spark):
    rng = np.random.default_rng(2)
    words = {
        "en": ["the", "with", "that", "house", "what"],
        "de": ["der", "und", "nicht", "haus", "schon"],
        "fi": ["talo", "joka", "sitten", "kuin", "mutta"],
    }
    kinds = ["en", "de"] * 200 + ["fi"] * 3 + ["en", "de", "fi"] * 10
    rows = [(i, " ".join(rng.choice(words[kind], 40)), "en" if kind == "fi" else kind) for i, kind in enumerate(kinds)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_languages(docs, fit_languages(docs.where("doc_id < 403"))).where("doc_id >= 403").collect()
    assert all(r.rejected == (kinds[r.doc_id] == "fi") for r in got) and len(got) == 30


def test_quality_counts_repeated_windows(spark):
    text = "a b c d e f\na b c d e g\na b c d e g " + "*" * 3
    row = judge_quality(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    words = re.findall(r"\S+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    assert (row.n_words, row.n_repeat_words, row.n_symbols, row.n_dup_lines, row.kept) == (19, len(covered), 3, 0, False)
