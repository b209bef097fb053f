"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The transducer reads a normalised text and writes pieces: an arc for every piece of the
vocabulary, and arcs that spell a character unknown to it in bytes.  Composing it with a text
gives a lattice, whose shortest path in the tropical semiring (costs add up, the least wins) is the
encoding.

* In a unigram model an arc costs its piece's negative score.
* In a merge (BPE) model pieces are the outcome of merges, best score first.  A sequence of
  pieces is that outcome exactly when no two neighbours, merged on their own, come out
  otherwise.  So a state is the last piece read, an arc between neighbours that don't stand
  costs infinity, and all others nothing.  One path of finite cost remains, which a search that
  tries long pieces first soon finds.

Texts are cut into words where no piece can reach over, and the encoding of a word is remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

BLANK = "▁"

#: Words, and pairs of neighbours, that a task remembers at most.
REMEMBERED = 400_000


class _Memory(dict):
    """A dictionary that computes missing values and never outgrows its limit."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            for old in list(self)[REMEMBERED // 2 :]:  # those met first are mostly the frequent ones
                del self[old]
        self[key] = value = self.compute(key)
        return value


class PieceTransducer:
    """Encodes and decodes with the vocabulary of a SentencePiece model file."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        rules = spec.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that leave the characters of a text as they are can be used")
        self.prefix = " " if rules.add_dummy_prefix else ""
        self.merges = spec.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        self.unknown = spec.trainer_spec.unk_id
        self.arcs, self.bytes, self.spelled = {}, {}, []
        for i, piece in enumerate(spec.pieces):
            if piece.type == piece.BYTE:
                self.bytes[int(piece.piece[1:-1], 16)] = i
                self.spelled.append(bytes([int(piece.piece[1:-1], 16)]))
            elif piece.type in (piece.NORMAL, piece.USER_DEFINED):
                self.arcs[piece.piece] = (i, piece.score)
                self.spelled.append(piece.piece.replace(BLANK, " ").encode())
            else:
                self.spelled.append(" ⁇ ".encode() if piece.type == piece.UNKNOWN else b"")
        self.longest = max(map(len, self.arcs), default=1)
        sizes: dict[str, set[int]] = {}
        for piece in self.arcs:
            sizes.setdefault(piece[:2], set()).add(len(piece))
        self.sizes = {start: sorted(found | {1}, reverse=True) for start, found in sizes.items()}
        self.cuts = re.compile(self._word_pattern())
        self.words = _Memory(self._encode_word)
        self.stands = _Memory(self._stands)
        self.halves = _Memory(self._halves)

    def _word_pattern(self) -> str:
        """Words, with the spaces before them, between which no piece of the vocabulary reaches."""
        if any(BLANK in piece.lstrip(BLANK) or "\n" in piece for piece in self.arcs):
            return r"[\s\S]+"
        return rf"[ {BLANK}]*[^ {BLANK}\n]+|[ {BLANK}]+|\n"

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge makes ``piece``; None if merging its characters doesn't."""
        parts = list(piece)
        while len(parts) > 2:
            scores = [self.arcs[a + b][1] if a + b in self.arcs else -np.inf for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                return None
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """Parts that stand at one end of ``piece`` while it is merged, with the score at which each goes."""
        parts, until = [], -np.inf
        while True:
            parts.append((piece, until))
            if len(piece) == 1:
                return parts
            halves = self.halves[piece]
            if halves is None:
                return []
            until, piece = self.arcs[piece][1], halves[side]

    def _stands(self, pair: tuple[str, str]) -> bool:
        """Whether no merge reaches over the border of two pieces before they are complete."""
        left, right = self._edge(pair[0], 1), self._edge(pair[1], 0)
        for a, a_goes in left:
            for b, b_goes in right:
                over = self.arcs.get(a + b)
                # of merges with equal scores the leftmost comes first
                if over and over[1] > a_goes and over[1] >= b_goes:
                    return False
        return bool(left and right)

    def _only_path(self, text: str) -> list[str]:
        """Pieces of the one path of finite cost; a character without a piece is an arc of its own."""
        arcs, stands, sizes, end = self.arcs, self.stands, self.sizes, len(text)
        dead: set[tuple[int, str]] = set()
        path = [(0, "", iter(sizes.get(text[:2], (1,))))]
        while path[-1][0] < end:
            at, last, choices = path[-1]
            for size in choices:
                to = at + size
                if to > end:
                    continue
                piece = text[at:to]
                if piece in arcs:
                    if last in arcs and not stands[last, piece]:
                        continue
                elif size > 1:
                    continue
                if not dead or (to, piece) not in dead:
                    path.append((to, piece, iter(sizes.get(text[to : to + 2], (1,)))))
                    break
            else:
                dead.add((at, last))
                path.pop()
        return [piece for _, piece, _ in path[1:]]

    def _cheapest_path(self, text: str) -> list[str]:
        """Pieces of the path with the least sum of costs; a character without a piece costs most."""
        best: list[tuple[float, str]] = [(0.0, "")] + [(np.inf, "")] * len(text)
        for at in range(len(text)):
            for to in range(at + 1, min(len(text), at + self.longest) + 1):
                piece = text[at:to]
                if piece in self.arcs or to == at + 1:
                    cost = best[at][0] - self.arcs.get(piece, (0, -1e6))[1]
                    if cost < best[to][0]:
                        best[to] = (cost, piece)
        path, at = [], len(text)
        while at:
            path.append(best[at][1])
            at -= len(path[-1])
        return path[::-1]

    def _encode_word(self, word: str) -> bytes:
        ids = []
        search = self._only_path if self.merges else self._cheapest_path
        for piece in search(word.replace(" ", BLANK)):
            if piece in self.arcs:
                ids.append(self.arcs[piece][0])
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.encode()]
            else:
                ids.append(self.unknown)
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        return np.frombuffer(b"".join(map(self.words.__getitem__, self.cuts.findall(self.prefix + text))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.spelled.__getitem__, ids.tolist())).decode(errors="replace")
        return text.removeprefix(self.prefix)


@lru_cache(maxsize=2)
def _load(name: str) -> PieceTransducer:
    with open(SparkFiles.get(name), "rb") as file:
        return PieceTransducer(file.read())


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each text of ``docs`` (doc_id, text; other columns are ignored) and decode it again.

    ``model_file`` is a SentencePiece model on the machine that starts the job; Spark sends it to
    the executors.  Returns one row per input row: doc_id, pieces (ids), n_pieces and restored, which tells
    whether decoding gives the text back.  That fails only for texts holding U+2581, which comes
    back as a space.  Null and empty texts have no pieces; a null text counts as restored.
    """
    spark = docs.sparkSession
    sentencepiece.SentencePieceProcessor(model_file=model_file)
    spark.sparkContext.addFile(model_file)
    name = model_file.rstrip("/").rpartition("/")[2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _load(name)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [text or "" for text in part["text"].to_pylist()]
                ids = [transducer.encode(text) for text in texts]
                sizes = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate(ids))),
                        pa.array(np.diff(sizes).astype(np.int64)),
                        pa.array([transducer.decode(i) == text for i, text in zip(ids, texts, strict=True)], pa.bool_()),
                    ],
                    names=["doc_id", "pieces", "n_pieces", "restored"],
                )

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"doc_id {kind}, pieces array<int>, n_pieces long, restored boolean")
