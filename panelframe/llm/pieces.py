"""SentencePiece encoding and decoding with a forward pass that words with a common beginning share.

A text becomes marked words (U+2581 stands for a blank and starts a word).  No
piece of a vocabulary reaches across the start of a word, so each distinct word
is encoded once.  The distinct words of a batch are visited in sorted order,
which walks their trie depth-first: the forward states of a word's first
characters are still there from the word before.

The forward state depends on the kind of vocabulary.  For unigram models it is
the best sum of scores up to a character, with the piece that ends there.  A
byte-pair vocabulary has no additive score; but its encoding of a text always
begins with its encoding of a shorter text, so the state is the one last piece
that byte-pair merging would leave at the end of that beginning.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelframe.llm.common import map_batches
from panelframe.session import read_table

MARK = "▁"
#: Encoded words and checked pairs that a worker remembers; bounds its memory.
REMEMBERED = 1_000_000
#: Types of pieces and models in the file format.
NORMAL, UNKNOWN, BYTE, UNIGRAM, BPE = 1, 2, 6, 1, 2
#: Texts encoded together; more of them share more beginnings of words.
TOGETHER = 500
#: Characters that decide which pieces can end at a place.
ENDING = 5
#: In place of a piece: the start of a word, and a character that no piece has.
START, OUTSIDE = -2, -1


class Vocabulary:
    """Encoder and decoder for one SentencePiece model file with the identity normalizer."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.model_type not in (UNIGRAM, BPE) or proto.normalizer_spec.name != "identity":
            raise ValueError("only unigram and BPE models with the identity normalizer are supported")
        if proto.normalizer_spec.remove_extra_whitespaces or not proto.normalizer_spec.escape_whitespaces:
            raise ValueError("models that drop or do not mark white space are not supported")
        self.merging = proto.trainer_spec.model_type == BPE
        self.prefix = MARK if proto.normalizer_spec.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("pieces that reach across words are not supported")
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.unknown = next((i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN), 0)
        self.unknown_score = min(self.scores.values(), default=0) - 10
        self.text = [p.piece for p in proto.pieces]
        self.long_endings: dict[str, set[int]] = {}
        for p in self.ids:
            if len(p) > ENDING:
                self.long_endings.setdefault(p[-ENDING:], set()).add(len(p))
        self.lengths: dict[str, tuple[int, ...]] = {}
        self.raw = [bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else p.piece.replace(MARK, " ").encode() if p.type == NORMAL else b"" for p in proto.pieces]
        # A line feed that no piece contains stands alone, which keeps words shorter.
        alone = "" if any("\n" in p for p in self.ids) else "\n"
        self.word = re.compile(f"{MARK}*[^{MARK}{alone}]+|{MARK}+" + (f"|{alone}" if alone else ""))
        # Ids are kept as bytes, which join into whole texts at once.
        self.packed = [np.int32(i).tobytes() for i in range(len(proto.pieces))]
        self.known: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}
        self.grown: dict[str, tuple[list, list] | None] = {}

    def merged(self, text: str) -> list[str]:
        """Byte-pair merging of a short text: join the neighbours whose union scores best, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            best = max(((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))))
            if best[0] == -np.inf:
                break
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def ends_of(self, piece: str) -> tuple[list, list] | None:
        """How the first and the last part of ``piece`` grow while its characters merge; None if they never become it.

        Each entry is a part, the level at which it appears and the level at
        which it is joined to its inner neighbour.  The level is the lowest
        score of any merge so far.
        """
        if piece not in self.grown:
            parts, level = list(piece), np.inf
            first, last = [[parts[0], level, -np.inf]], [[parts[-1], level, -np.inf]]
            while len(parts) > 1:
                score, i = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
                if score == -np.inf:
                    break
                i, level = -i, min(level, score)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                for side, at in ((first, 0), (last, len(parts) - 1)):
                    if i == at:
                        side[-1][2] = level
                        side.append([parts[i], level, -np.inf])
            self.grown[piece] = (first, last) if len(parts) == 1 else None
        return self.grown[piece]

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether merging the texts of two pieces gives back exactly these two (``left`` may also be START or OUTSIDE).

        They join if, while both still have the parts next to the boundary, the
        union of these parts scores better than what either side does next.
        """
        inner = self.ends_of(self.text[right])
        if inner is None or left < 0:
            return inner is not None
        for a, from_a, until_a in self.ends_of(self.text[left])[1]:
            for b, from_b, until_b in inner[0]:
                union = self.scores.get(a + b)
                if union is not None:
                    level, until = min(union, from_a, from_b), max(until_a, until_b)
                    if level == until:
                        return self.merged(self.text[left] + self.text[right]) == [self.text[left], self.text[right]]
                    if level > until:
                        return False
        return True

    def possible_lengths(self, ending: str) -> tuple[int, ...]:
        """Lengths, longest first, of the pieces that can end where a word has these last characters (ENDING of them, or the whole word so far)."""
        short = {n for n in range(1, len(ending) + 1) if ending[-n:] in self.ids}
        return tuple(sorted(short | self.long_endings.get(ending, set()), reverse=True))

    def learn(self, words: set[str]) -> None:
        """Encode new words in trie order, going back only to where a word parts from the one before."""
        if len(self.known) + len(words) > REMEMBERED:
            self.known.clear()
        for memory in (self.pairs, self.lengths):
            if len(memory) > REMEMBERED:
                memory.clear()
        known, ids, pairs, lengths, merging = self.known, self.ids, self.pairs, self.lengths, self.merging
        # Forward states by number of characters: the last piece, all ids so far, and for unigram models the score.
        before, last, out, total = "", [START], [b""], [0.0]
        packed = self.packed
        for word in sorted(words):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :], out[shared + 1 :], total[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                ending = word[end - ENDING if end > ENDING else 0 : end]
                possible = lengths.get(ending)
                if possible is None:
                    possible = lengths[ending] = self.possible_lengths(ending)
                best, choice, begin = -np.inf, OUTSIDE, end - 1
                for length in possible:
                    start = end - length
                    piece = ids.get(word[start:end]) if start >= 0 else None
                    if piece is None:
                        continue
                    if merging:
                        pair = last[start] << 32 | piece
                        apart = pairs.get(pair)
                        if apart is None:
                            apart = pairs[pair] = self.stays_apart(last[start], piece)
                        if apart:
                            choice, begin = piece, start
                            break
                    elif total[start] + self.scores[self.text[piece]] > best:
                        best, choice, begin = total[start] + self.scores[self.text[piece]], piece, start
                last.append(choice)
                out.append(out[begin] + (packed[choice] if choice >= 0 else self.outside(word[end - 1])))
                total.append(best if choice >= 0 else total[end - 1] + self.unknown_score)
            known[word] = out[-1]
            before = word

    def outside(self, character: str) -> bytes:
        """Ids of a character without a piece: its bytes, or the unknown id."""
        return b"".join(self.packed[self.bytes[b]] for b in character.encode()) if self.bytes else self.packed[self.unknown]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.word.findall(self.prefix + t.replace(" ", MARK)) if t else [] for t in texts]
        distinct = set(chain.from_iterable(split))
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            new = distinct
        self.learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.raw.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    """A worker's vocabulary, with the words it has met, kept from task to task."""
    return Vocabulary(model)


def encode_batches(model):
    """Task function: append pieces, n_pieces and exact to record batches that have a column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(start, TOGETHER)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = vocabulary.encode(texts)
                ends = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
                pieces = pa.ListArray.from_arrays(ends, np.concatenate(ids))
                exact = pa.array([vocabulary.decode(i) == t for i, t in zip(ids, texts, strict=True)])
                yield pa.record_batch(
                    [*part.columns, pieces, pa.array(np.diff(ends).astype(np.int64)), exact], [*part.schema.names, "pieces", "n_pieces", "exact"]
                )

    return run


def decode_batches(model):
    """Task function: append decoded to record batches that have a column ``pieces``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model.value)
        for batch in batches:
            texts = [vocabulary.decode(np.array(i or [], dtype=np.int32)) for i in batch.column("pieces").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return run


def default_model() -> str:
    """piece_bpe_32k.model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _without(docs: DataFrame, *names: str) -> DataFrame:
    return docs.select(*[f"`{c}`" for c in docs.columns if c not in names])


def encode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``docs`` with pieces (ids), n_pieces and exact: whether decoding gives the text back.

    Null and empty texts have no pieces.  A text that itself contains U+2581 is
    not exact, as the mark decodes to a blank.  Input columns with the names of
    the new ones are replaced, all others carried along.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file or default_model()).read_bytes())
    docs = _without(docs, "pieces", "n_pieces", "exact")
    return map_batches(docs, encode_batches(model), "text", "pieces array<int>, n_pieces long, exact boolean")


def decode(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``encoded`` (pieces, ...) with the text of its pieces as ``decoded``; null pieces give an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_file or default_model()).read_bytes())
    encoded = _without(encoded, "decoded")
    return map_batches(encoded, decode_batches(model), "pieces", "decoded string")


def run_piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document: doc_id, pieces, n_pieces and exact."""
    return encode(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
