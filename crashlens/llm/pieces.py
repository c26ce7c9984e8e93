"""Encode texts into the ids of a SentencePiece model, and decode them again.

White space becomes a mark at the start of the next word, and pieces never
reach over the end of a word, so each distinct marked word is encoded once.
The distinct words are sorted, which puts them in the order of a depth-first
walk through their trie: neighbours share a prefix, and the forward table of
a Viterbi search over that prefix is reused.  Only the characters after it
are new work.

In a unigram model, the table holds the best total score of each prefix and
where its last piece starts.  In a byte-pair model, scores are the order of
merges rather than probabilities.  There a step is allowed only where merging
the two neighbouring pieces would give the same two pieces again.  Exactly
one path is then open to each prefix, and it is what merging the prefix gives.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from crashlens.llm.words import with_text_column

#: Distinct words whose ids a task remembers, at most.
REMEMBERED = 200_000
_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_MARKED_WORD = re.compile(r" *[^ ]+| +")


class Encoder:
    """Encodes and decodes with one model, given as the content of its file."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.texts = SentencePieceProcessor(model_proto=model)
        self.merges = proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        plain = {p.piece.replace(_MARK, " "): (k, p.score) for k, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        if any(re.search("[^ ] ", p) for p in plain) or any(p.type == kinds.USER_DEFINED for p in proto.pieces) or proto.normalizer_spec.precompiled_charsmap:
            raise ValueError("the model has pieces over several words, own symbols or a text normalisation, which are not supported")
        self.ids = {p: k for p, (k, _) in plain.items()}
        self.scores = {p: s for p, (_, s) in plain.items()}
        self.longest = max(map(len, plain), default=1)
        self.unknown = next(k for k, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.bytes = [k for k, p in enumerate(proto.pieces) if p.type == kinds.BYTE]
        self.least = min(self.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self.remembered: dict[str, bytes] = {}
        self.codes = {p: self._code(p) for p in self.ids}
        self.stable: dict[str, dict[str, bool]] = {}  # whether merging leaves two neighbours apart and whole

    def merged(self, text: str) -> list[str]:
        """What merging neighbours gives, best score and then leftmost first."""
        parts = list(text)
        while options := [(self.scores[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]:
            k = -max(options)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _code(self, piece: str) -> bytes:
        """The ids of a piece, or those that stand for a character without one, as 32-bit integers."""
        ids = [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]
        return array("i", ids).tobytes()

    def _learn(self, words: Iterable[str]) -> None:
        """Encode distinct words in sorted order, reusing the forward table over shared prefixes.

        The table holds, for each length of the prefix, its last piece, that
        piece's ids and the total score.
        """
        pieces, totals, coded, last = [""], [0.0], [b""], ""
        step = self._merge_step if self.merges else self._score_step
        for word in sorted(words):
            shared, most = 0, min(len(word), len(last))
            while shared < most and word[shared] == last[shared]:
                shared += 1
            del pieces[shared + 1 :], totals[shared + 1 :], coded[shared + 1 :]
            step(word, shared + 1, pieces, totals, coded)
            parts, end, last = [], len(word), word
            while end:
                parts.append(coded[end])
                end -= len(pieces[end])
            self.remembered[word] = b"".join(reversed(parts))

    def _merge_step(self, word: str, first: int, pieces: list[str], totals: list[float], coded: list[bytes]) -> None:
        """Extend the table by the one piece that merging leaves last."""
        codes, stable, longest = self.codes, self.stable, self.longest
        for end in range(first, len(word) + 1):
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                piece = word[start:end]
                code = codes.get(piece)
                if code is None:
                    if start < end - 1:
                        continue
                    code = codes[piece] = self._code(piece)
                after = stable.get(pieces[start])
                if after is None:
                    after = stable[pieces[start]] = {}
                allowed = after.get(piece)
                if allowed is None:
                    left = pieces[start]
                    allowed = after[piece] = self.merged(left + piece) == ([left, piece] if left else [piece])
                if allowed:
                    break
            pieces.append(piece)
            totals.append(0.0)
            coded.append(code)

    def _score_step(self, word: str, first: int, pieces: list[str], totals: list[float], coded: list[bytes]) -> None:
        """Extend the table by the last piece of the best total score."""
        for end in range(first, len(word) + 1):
            options = [(totals[k] + self.scores[word[k:end]], -k) for k in range(max(0, end - self.longest), end) if word[k:end] in self.scores]
            if word[end - 1] not in self.scores:
                options.append((totals[end - 1] + self.least, 1 - end))
            total, start = max(options)
            pieces.append(word[-start:end])
            totals.append(total)
            coded.append(self._code(pieces[-1]))

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text; null and empty texts have none."""
        split = [_MARKED_WORD.findall(" " + t.replace(_MARK, " ")) if t else [] for t in texts]
        if len(self.remembered) > REMEMBERED:
            self.remembered.clear()
        self._learn({w for words in split for w in words}.difference(self.remembered))
        return [np.frombuffer(b"".join(map(self.remembered.__getitem__, words)), np.int32) for words in split]


_encoders: dict[int, Encoder] = {}


def _encoder(model: bytes) -> Encoder:
    """The encoder of a model, kept for the next task of this Python worker."""
    if hash(model) not in _encoders:
        _encoders.clear()
        _encoders[hash(model)] = Encoder(model)
    return _encoders[hash(model)]


def encode_texts(
    docs: DataFrame, model_file: str, text_col: str = "text", out_col: str = "token_ids", keep: list[str] | None = None, check_col: str | None = None
) -> DataFrame:
    """Add the ids of each whole text as an array of integers.

    With ``check_col``, each text's ids are decoded again at once, and that
    column tells whether they give the text back.

    They equal those of SentencePiece's own encoder, without marks for the
    start or end of a text.  Null and empty texts have an empty array.
    Repeated rows are encoded alike.  The Spark driver reads ``model_file``
    and broadcasts it, so its size is that of a vocabulary.  All columns of
    ``docs`` stay, or those of ``keep``; an earlier ``out_col`` is replaced.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        encoder = _encoder(model.value)

        def encode(texts: pa.Array, _: pa.RecordBatch) -> dict:
            given = [t or "" for t in texts.to_pylist()]
            ids = encoder.encode(given)
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            same = [encoder.texts.decode(x.tolist()) == t.replace(_MARK, " ") for x, t in zip(ids, given)] if check_col else [None] * len(ids)
            return {"ids": pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.empty(0, np.int32)])), "same": same}

        return encode

    encoded = with_text_column(docs, text_col, out_col, "ids array<int>, same boolean", start, keep)
    found = F.col(f"`{out_col}`")
    return encoded.withColumns({**({check_col: found.same} if check_col else {}), out_col: found.ids})


def decode_texts(docs: DataFrame, model_file: str, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """Add the text of each array of ids; null arrays give null.

    Decoding an encoded text gives the text back, except that the character
    SentencePiece marks spaces with comes back as a space.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decode(ids):
        texts = _encoder(model.value).texts
        return ids.map(lambda x: None if x is None else texts.decode(x.tolist()))

    return docs.withColumn(out_col, decode(F.col(f"`{ids_col}`")))
