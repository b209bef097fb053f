"""The language of a text: the nearest of several centroids per language, with a limit on distance.

A text is the TF-IDF vector of its byte trigrams, hashed into a fixed number of places and
normalised.  The vectors of each language in a labelled sample are clustered, and a text gets the
language of the centroid with the highest cosine.  A text is rejected when it lies much farther
from every centroid than nearly all sample texts of its length.  A few sample texts with a wrong
label neither get a centroid nor move that limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialrank.llm.words import chunks, read_bytes

#: Places that trigrams are hashed into, and centroids per language.
PLACES, CENTROIDS = 4096, 4

#: Parts of a language among which its sample is sought first.
PARTS = 64

#: A text is rejected below this share of a low quantile of the cosines that sample texts of its length have.
TOLERANCE, LOW = 0.5, 0.05

#: Least share of a language's sample texts that a centroid stands for.
LEAST = 0.02

_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[65:91] += 32
_PLAIN[[i for i in range(128) if not chr(i).isalpha()]] = 32


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    floors: np.ndarray


def _counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Matrices of log-scaled trigram counts, a chunk of whole texts each."""
    for _, part in chunks(texts):
        data, bounds = read_bytes(part)
        codes = _PLAIN[data]
        grams = codes[:-2] << np.uint32(16) | codes[1:-1] << np.uint32(8) | codes[2:]
        places = (grams * np.uint32(0x9E3779B1)) >> np.uint32(20)
        rows = np.zeros((len(part), PLACES), np.float32)
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            if b - a > 2:
                rows[i] = np.bincount(places[a : b - 2], minlength=PLACES)
        yield rows


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    rows = np.log1p(counts) * weights
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(1 + counts.sum(axis=1)).astype(int), 15)


def _centre(rows: np.ndarray) -> np.ndarray:
    total = rows.sum(axis=0)
    return total / max(np.linalg.norm(total), 1e-9)


def _cluster(rows: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from groups of rows that lie far apart; clusters of very few rows are left out."""
    few = max(2, round(LEAST * len(rows)))
    centres = _centre(rows)[None]
    while len(centres) < min(k, len(rows)):
        far = rows[np.argsort((rows @ centres.T).max(axis=1))[int(LOW * len(rows))]]
        centres = np.vstack([centres, _centre(rows[np.argsort(-(rows @ far))[:few]])])
    for _ in range(10):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = np.array([_centre(rows[nearest == c]) if (nearest == c).any() else centres[c] for c in range(len(centres))])
    sizes = np.bincount((rows @ centres.T).argmax(axis=1), minlength=len(centres))
    return centres[sizes >= min(few, sizes.max())]


def fit_languages(labelled: DataFrame, sample_rows: int = 2000) -> LanguageModel | None:
    """Learn from ``labelled`` (doc_id, text, lang), on at most ``sample_rows`` rows, as many of each language.

    Rows without text, label or doc_id are left out; None when no row is left.
    """
    rows = labelled.where("text is not null and lang is not null and doc_id is not null")
    languages = sorted(r[0] for r in rows.select("lang").distinct().limit(sample_rows).collect())
    if not languages:
        return None
    each = max(1, sample_rows // len(languages))
    chosen = rows.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    # first within parts of a language, so that no task sorts all rows of a common one
    for group in (["lang", F.pmod("hash", F.lit(PARTS))], ["lang"]):
        order = Window.partitionBy(*group).orderBy("hash", "doc_id")
        chosen = chosen.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= each).drop("nth")
    # at most sample_rows rows, so they can be sent to every task and texts stay where they are
    sample = rows.select("doc_id", "text", "lang").join(F.broadcast(chosen.drop("hash")), ["doc_id", "lang"], "left_semi")
    sample = sample.select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for counts in _counts(batch["text"]):
                packed = pa.array([row.astype(np.uint32).tobytes() for row in counts], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["lang"].slice(at, len(counts)), packed], names=["lang", "counts"])
                at += len(counts)

    found = sample.mapInArrow(count, "lang string, counts binary").toArrow()
    labels = np.array(found["lang"].to_pylist())
    counts = np.array([np.frombuffer(c, np.uint32) for c in found["counts"].to_pylist()], np.float32)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = _vectors(counts, weights)
    groups = [_cluster(vectors[labels == language], CENTROIDS) for language in languages]
    centroids = np.vstack(groups).astype(np.float32)
    nearest = (vectors @ centroids.T).max(axis=1)
    floors, lengths = np.zeros(16, np.float32), _length_class(counts)
    for k in range(16):  # short texts have few trigrams and lie farther from any centroid
        longer = nearest[lengths == k]
        floors[k] = TOLERANCE * np.quantile(longer, LOW) if len(longer) >= 20 else floors[k - 1] if k else 0
    return LanguageModel(languages, weights, centroids, np.repeat(np.arange(len(groups)), [len(g) for g in groups]), floors)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of each text of ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per input row: doc_id, lang_pred, score (the cosine, 0 to 1) and rejected.
    Texts that are null or have no letter, and all texts when there is no model, get ``und`` with
    score 0 and are rejected.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("worded", F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False)))
    if model is None:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, scores, far = [], [], []
            for counts in _counts(batch["text"]):
                cosines = _vectors(counts, model.weights) @ model.centroids.T
                owners.append(model.owners[cosines.argmax(axis=1)])
                scores.append(cosines.max(axis=1))
                far.append(scores[-1] < model.floors[_length_class(counts)])
            worded = batch["worded"].to_numpy(zero_copy_only=False)
            owner, score, rejected = (np.concatenate([*x, np.zeros(0, int)]) for x in (owners, scores, far))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([model.languages[int(o)] if w else "und" for o, w in zip(owner, worded, strict=True)], pa.string()),
                    pa.array(np.where(worded, np.clip(score, 0, 1), 0).astype(float)),
                    pa.array(rejected.astype(bool) | ~worded),
                ],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, rejected boolean")
