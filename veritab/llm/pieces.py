"""Encode texts to subword pieces and back with a batched Viterbi search.

The pieces and their scores come from a given SentencePiece model file; no
tokenizer is trained.  The encoding of a text is the sequence of pieces with
the highest total score.  Since no piece runs from a letter into a space,
texts are cut in front of each space and every distinct word is solved once.
Words of equal length advance together: hashes of their substrings probe the
sorted hashes of all pieces, and vectorised maxima keep the back-pointers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from veritab.llm.texts import ragged, slices

SPACE = "▁"  # how piece files write a space
WORD = re.compile(r" *[^ ]+| +$")
BASE = np.uint64(0x9E3779B97F4A7C15)
#: How far below the lowest piece a character without a piece scores.
UNKNOWN_PENALTY = 10.0
#: Longer words, such as texts without spaces, are solved one by one.
LONG_WORD = 200
#: The upper 20 bits of a hash index a table of those that any piece has.
SEEN_SHIFT = np.uint64(44)


def _mixed(points: np.ndarray) -> np.ndarray:
    c = points.astype(np.uint64) + np.uint64(1)
    c = (c ^ (c << np.uint64(21))) * np.uint64(0xD6E8FEB86659FD93)
    return c ^ (c >> np.uint64(32))


def _hashes(points: np.ndarray) -> np.ndarray:
    """Prefix hashes of equal-length words, given as a row of code points each."""
    out = np.zeros((points.shape[1] + 1, len(points)), np.uint64)
    for j in range(points.shape[1]):
        out[j + 1] = out[j] * BASE + _mixed(points[:, j])
    return out


@dataclass(frozen=True)
class PieceTable:
    """The pieces of a model: sorted substring hashes with their ids and scores.

    Scores are log-probabilities.  A unigram model file states them.  A file of
    merges only ranks its pieces (whole numbers 0, -1, -2, ...), so the piece
    of rank r gets the probability that Zipf's law gives it.
    """

    keys: np.ndarray
    seen: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    byte_ids: np.ndarray
    texts: tuple[bytes, ...]

    @staticmethod
    def read(model_file: str) -> PieceTable:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        texts, byte_ids, plain = [b""] * size, np.full(256, -1, np.int32), []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[1:-1], 16)] = i
                texts[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                texts[i] = piece.replace(SPACE, " ").encode()
                plain.append((piece.replace(SPACE, " "), i, model.get_score(i)))
        if (byte_ids < 0).any():
            raise ValueError("the model has no byte pieces, so not every text could be restored")
        keys = np.array([_hashes(np.array([[ord(c) for c in p]]))[-1, 0] for p, _, _ in plain], np.uint64)
        scores = np.array([s for _, _, s in plain], np.float64)
        if (scores == np.round(scores)).all():
            rank = np.minimum(-scores, len(plain))
            scores = -np.log((rank + 1) * np.sum(1 / np.arange(1, len(plain) + 1)))
        order = np.argsort(keys)
        seen = np.zeros(1 << 20, bool)
        seen[keys >> SEEN_SHIFT] = True
        return PieceTable(keys[order], seen, np.array([i for _, i, _ in plain], np.int32)[order], scores[order],
                          max(len(p) for p, _, _ in plain), byte_ids, tuple(texts))

    def _solve(self, words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
        """For words of one length: the best piece that ends at each place (-1: no piece) and its length."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), length)
        prefix = _hashes(points)
        power = np.cumprod(np.append(np.uint64(1), np.full(self.longest, BASE)))
        unknown = self.scores.min() - UNKNOWN_PENALTY
        best = np.full((length + 1, len(words)), -np.inf)
        best[0] = 0.0
        piece = np.full((length + 1, len(words)), -1, np.int32)
        step = np.ones((length + 1, len(words)), np.int32)
        for end in range(1, length + 1):
            best[end] = best[end - 1] + unknown
            for n in range(min(self.longest, end), 0, -1):
                key = prefix[end] - prefix[end - n] * power[n]
                word = np.flatnonzero(self.seen[key >> SEEN_SHIFT])  # most substrings are no piece
                key = key[word]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                score = best[end - n][word] + self.scores[at]
                better = (self.keys[at] == key) & (score > best[end][word])
                word, at = word[better], at[better]
                best[end][word], piece[end][word], step[end][word] = score[better], self.ids[at], n
        return piece, step

    def _solve_long(self, word: str) -> tuple[np.ndarray, np.ndarray]:
        """What ``_solve`` finds, for one long word: all its places probe the pieces together, one substring length at a time."""
        points = _mixed(np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32))
        key, found = np.zeros(len(points), np.uint64), []
        for n in range(1, min(self.longest, len(points)) + 1):
            key = key[:len(points) - n + 1] * BASE + points[n - 1:]
            start = np.flatnonzero(self.seen[key >> SEEN_SHIFT])
            at = np.minimum(np.searchsorted(self.keys, key[start]), len(self.keys) - 1)
            is_piece = self.keys[at] == key[start]
            found.append((start[is_piece] + n, np.full(is_piece.sum(), n), at[is_piece]))
        ends, sizes, at = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((-sizes, ends))
        ends, sizes, at = ends[order], sizes[order], at[order]
        cuts = np.searchsorted(ends, np.arange(len(points) + 2)).tolist()
        lengths, scores, ids = sizes.tolist(), self.scores[at].tolist(), self.ids[at].tolist()
        unknown = float(self.scores.min() - UNKNOWN_PENALTY)
        best, piece, step = [0.0], [-1], [1]
        for end in range(1, len(points) + 1):
            top, which, size = best[end - 1] + unknown, -1, 1
            for k in range(cuts[end], cuts[end + 1]):
                score = best[end - lengths[k]] + scores[k]
                if score > top:
                    top, which, size = score, ids[k], lengths[k]
            best.append(top)
            piece.append(which)
            step.append(size)
        return np.array(piece, np.int32)[:, None], np.array(step, np.int32)[:, None]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids of distinct words, one after another, and how many each word has."""
        counts, found = np.zeros(len(words), np.int64), []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths[lengths > 0]).tolist():
            of_length = np.flatnonzero(lengths == length)
            parts = len(of_length) if length > LONG_WORD else -(-len(of_length) * length // 400_000)
            for at in np.array_split(of_length, parts):
                piece, step = self._solve_long(words[at[0]]) if length > LONG_WORD else self._solve([words[i] for i in at], length)
                place, rows, depth = np.full(len(at), length), np.arange(len(at)), 0
                while len(rows):
                    ids = piece[place, rows]
                    raw = np.flatnonzero(ids < 0)
                    found.append((at[rows[ids >= 0]], np.full((ids >= 0).sum(), depth), ids[ids >= 0]))
                    for k in raw.tolist():  # a character without a piece becomes its bytes
                        data = words[at[rows[k]]][place[k] - 1].encode("utf-8", "surrogatepass")
                        n = len(data)
                        found.append((np.full(n, at[rows[k]]), depth + (n - np.arange(n)) / (n + 1), self.byte_ids[list(data)]))
                    place = place - step[place, rows]
                    rows, place, depth = rows[place > 0], place[place > 0], depth + 1
        if not found:
            return np.zeros(0, np.int32), counts
        word, depth, ids = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((-depth, word))
        return ids[order].astype(np.int32), np.bincount(word, minlength=len(words)).astype(np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of piece ids for each text; null for a null text, no pieces for an empty one."""
        spaced = pc.binary_join_element_wise(pa.scalar(" "), texts.cast(pa.string()), "")
        filled = pc.fill_null(spaced, "")
        runs = pc.or_(pc.match_substring(filled, "  "), pc.ends_with(filled, " "))
        if pc.any(runs).as_py():
            parts = pa.array([WORD.findall(x) if len(x) > 1 else [] for x in filled.to_pylist()], pa.list_(pa.string()))
            counts, flat = pc.list_value_length(parts).to_numpy(zero_copy_only=False), parts.flatten()
        else:
            parts = pc.split_pattern(filled, " ")
            counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
            flat, first = parts.flatten(), np.zeros(int(counts.sum()), bool)
            first[np.cumsum(counts) - counts] = True
            flat = pc.binary_join_element_wise(pa.scalar(" "), flat.filter(pa.array(~first)), "")
            counts = counts - 1
        coded = flat.dictionary_encode()
        ids, sizes = self.encode_words(coded.dictionary.to_pylist())
        word = coded.indices.to_numpy(zero_copy_only=False)
        starts = np.cumsum(sizes) - sizes
        out = ids[ragged(starts[word], sizes[word])]
        ends = np.concatenate([[0], np.cumsum(sizes[word])])[np.concatenate([[0], np.cumsum(counts)])]
        valid = None if not texts.null_count else pc.is_null(texts)
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(out, pa.int32()), mask=valid)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of piece ids; null for null."""
        flat = pa.array(self.texts, pa.binary()).take(ids.flatten())
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
        lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), flat)
        joined = pc.binary_join(lists, pa.scalar(b"", pa.binary()))
        text = pc.utf8_slice_codeunits(joined.cast(pa.string()), 1)  # without the space put in front when encoding
        return pc.if_else(pc.is_null(ids), pa.scalar(None, pa.string()), text)


def encoder(spark: SparkSession, model_file: str):
    """A function from a text column to its piece ids, for the model in ``model_file``.

    Null texts give null and empty texts an empty list.  ``decoder`` restores
    every text exactly: characters without a piece are written as bytes.
    """
    table = spark.sparkContext.broadcast(PieceTable.read(model_file))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(table.value.encode, slices(texts))

    return F.arrow_udf(encode, "array<int>").asNondeterministic()


def decoder(spark: SparkSession, model_file: str):
    """A function from a column of piece ids to the text; null for null."""
    table = spark.sparkContext.broadcast(PieceTable.read(model_file))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from (table.value.decode(ids.slice(k, 500)) for k in range(0, len(ids), 500))

    return F.arrow_udf(decode, "string").asNondeterministic()


def with_pieces(docs, model_file: str, text_column: str = "text", column: str = "piece_ids"):
    """``docs`` with a new column of piece ids; every row and other column stays as it is."""
    return docs.withColumn(column, encoder(docs.sparkSession, model_file)(F.col(text_column)))
