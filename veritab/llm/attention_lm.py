"""Score texts with a small causal self-attention model trained in numpy.

The model reads subword ids of a given piece model, ranked by frequency.  Every
piece has an embedding of its own.  The next one is predicted in two steps: a
class of pieces of similar frequency, then the piece in it by yes-no decisions
in a balanced tree, each with weights of its own.  Training tasks start from the same weights, learn from
consecutive windows that cover every token of their documents, and their weights
are averaged; the next part of the documents goes on from there.  To score a
text, overlapping windows run through masked attention in batches, and each
token is scored once, in the window that gives it most context.  Beside it
stands a plain word-count score as a base line.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritab.llm.texts import LOWER_BYTES, ragged, slices, split_words, sums_by_run
from veritab.session import fresh_path

WIDTH = 16
#: The end token's rank; pieces follow it, the most frequent first.
END = 0
#: Tokens of a window, and how many of them only give context to the rest.
WINDOW, OVERLAP = 32, 8
PARTS, BATCH, RATE = 3, 128, 0.1
#: Windows that are scored at a time.
SCORED = 512
#: Trees of classes up to this one are decided for all their nodes at once.
SMALL = 8
#: Words that every task knows; the counts of all others meet their documents in a join.
FREQUENT = 100_000


def fresh_weights(frequencies: np.ndarray) -> dict[str, np.ndarray]:
    """Small random weights in rows of WIDTH; at first, predictions follow the tokens' frequencies by rank.

    Class k holds the 2**k ranks from 2**k - 1 on.  The nodes of its tree are rows 2**k to 2**(k + 1) - 2.
    The last number of a class or node is its bias.
    """
    rng = np.random.default_rng(0)
    classes = len(frequencies).bit_length()
    sizes = {"place": WINDOW, "query": WIDTH, "key": WIDTH, "value": WIDTH, "class": classes, "token": len(frequencies), "node": 1 << classes}
    weights = {k: (rng.standard_normal((n, WIDTH)) * 0.2).astype(np.float32) for k, n in sizes.items()}
    weights["node"][:] = 0
    shares = np.full(1 << classes, 1e-9)
    shares[1:len(frequencies) + 1] = frequencies / frequencies.sum()
    for k in range(classes):
        mass = shares[1 << k:2 << k]
        for depth in reversed(range(k)):
            no, yes = mass.reshape(-1, 2).T
            weights["node"][(1 << k) - 1 + (1 << depth):(1 << k) - 1 + (2 << depth), -1] = np.log(yes / no)
            mass = no + yes
        weights["class"][k, -1] = np.log(mass[0])
    return weights


#: Attention scores and logits are capped; for later places so low that they get no share.
CAP = np.float32(60)
MOST = np.where(np.tri(WINDOW, dtype=bool), CAP, np.float32(-1e9))


def _attended(w: dict, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
    """Embedded tokens of a batch of windows, also transposed, their queries in terms of embeddings, attention, its sums' inverses and the attended means.

    Queries meet embeddings instead of keys, and values follow from the means, which are narrower than the attention.
    """
    x = w["token"].take(tokens, axis=0)
    x += w["place"]
    asked = (x.reshape(-1, WIDTH) @ _match(w)).reshape(x.shape)
    across = np.ascontiguousarray(x.transpose(0, 2, 1))  # products with a copy are faster
    heat = asked @ across
    np.exp(np.minimum(heat, MOST, out=heat), out=heat)
    inverse = 1 / (heat.reshape(-1, WINDOW) @ np.ones(WINDOW, heat.dtype))[:, None]
    mean = (heat @ x).reshape(-1, WIDTH)
    mean *= inverse
    return x, across, asked, heat, inverse, mean


def _match(w: dict) -> np.ndarray:
    return w["query"] @ w["key"].T * np.float32(WIDTH ** -0.5)


def _hidden(w: dict, x: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """What the next token is predicted from, a row for each place; its last number is 1, for the biases."""
    h = mean @ w["value"]
    h += x.reshape(-1, WIDTH)
    h[:, -1] = 1
    return h


def _class_shares(w: dict, h: np.ndarray) -> np.ndarray:
    p = h @ w["class"].T
    np.exp(np.minimum(p, CAP, out=p), out=p)
    p /= (p @ np.ones(p.shape[1], p.dtype))[:, None]
    return p


#: For each small class, the nodes on the way to each of its pieces, and 1 or -1 for the decision at each.
PATHS = [(np.arange(1 << k, 2 << k)[:, None] >> np.arange(1, k + 1)) - 1 for k in range(SMALL + 1)]
SIGNS = [(1 - 2 * (np.arange(1 << k)[:, None] >> np.arange(k) & 1)).astype(np.float32) for k in range(SMALL + 1)]


def _small_trees(w: dict, h: np.ndarray, code: np.ndarray, kind: np.ndarray) -> Iterator[tuple]:
    """The decisions of each class up to SMALL: its rows, first node, nodes' weights, places of the decisions among rows and nodes, signs and odds.

    A matrix product with the whole tree costs less than fetching each row's nodes.
    """
    ends = np.searchsorted(-kind, -np.arange(SMALL + 2), side="right").tolist()
    for k in range(1, SMALL + 1):
        rows = slice(ends[k + 1], ends[k])
        if rows.start == rows.stop:
            continue
        own, piece = w["node"][1 << k:(2 << k) - 1], code[rows] - (1 << k)
        at = PATHS[k].take(piece, axis=0)
        at += np.arange(0, len(piece) * len(own), len(own))[:, None]
        sign = SIGNS[k].take(piece, axis=0)
        odds = (h[rows] @ own.T).take(at)
        odds *= sign
        yield rows, 1 << k, own, at, sign, np.exp(np.minimum(odds, CAP, out=odds), out=odds)


def _large_trees(w: dict, h: np.ndarray, code: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, ...]:
    """The decisions of all classes above SMALL, those of a row one after another: rows, nodes, their weights, signs and the odds against each."""
    deep = kind[:np.searchsorted(-kind, -SMALL)]
    row = np.repeat(np.arange(len(deep)), deep)
    path = code.take(row) >> ragged(np.zeros(len(deep), np.int64), deep)
    node = (path >> 1) + (1 << deep.take(row)) - 1
    sign = (1 - 2 * (path & 1)).astype(h.dtype)
    own = w["node"].take(node, axis=0)
    odds = np.einsum("ij,ij->i", h.take(row, axis=0), own) * sign
    return row, node, own, sign, np.exp(np.minimum(odds, CAP, out=odds), out=odds)


def _falling(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of falling ranks, and in it the ranks plus one and their classes."""
    order = _order(targets)[::-1]
    code = targets.take(order) + 1
    return order, code, np.frexp(code.astype(np.float64))[1].astype(np.int64) - 1


def _order(numbers: np.ndarray) -> np.ndarray:
    """The order of rising numbers; short ones sort fastest."""
    return np.argsort(numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))), kind="stable")


def _run_sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One of each run of equal row numbers, and the sum of their values."""
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])[:len(rows)])
    if not len(first):
        return rows, values
    pairs = values.view(np.result_type(values, np.complex64))  # half as many numbers to add
    return rows[first], np.add.reduceat(pairs, first).view(values.dtype)


def gradients(w: dict, tokens: np.ndarray, targets: np.ndarray) -> tuple[float, dict[str, tuple[np.ndarray, np.ndarray]]]:
    """Mean loss in nats over all targets of at least 0, and for every weight the rows that matter with their gradients."""
    x, across, asked, heat, inverse, mean = _attended(w, tokens)
    targets = targets.ravel()
    at = np.flatnonzero(targets >= 0)
    order, code, kind = _falling(targets[at])
    at = at[order]
    h = _hidden(w, x, mean).take(at, axis=0)
    each = h.dtype.type(1 / len(at))
    p, mine = _class_shares(w, h), (np.arange(len(at)), kind)
    loss = -np.log(p[mine]).sum()
    p[mine] -= 1
    p *= each
    back_h = p @ w["class"]
    row, node, own, sign, odds = _large_trees(w, h, code, kind)
    loss += np.log(1 + odds).sum()
    error = (odds / (1 + odds) * sign * each)[:, None]
    own *= error
    change = _run_sums(row, own)[1]
    back_h[:len(change)] += change
    order = _order(node)
    found = [_run_sums(node.take(order), (h.take(row, axis=0) * error).take(order, axis=0))]
    for rows, first, own, where, sign, odds in _small_trees(w, h, code, kind):
        more = 1 + odds
        loss += np.log(more).sum()
        odds /= more
        odds *= sign
        odds *= each
        error = np.zeros((len(odds), len(own)), h.dtype)
        error.ravel()[where] = odds
        back_h[rows] += error @ own
        slope = error.T @ h[rows]
        met = np.flatnonzero(slope.any(axis=1))
        found.append((first + met, slope[met]))
    back_h[:, -1] = 0
    dh = np.zeros((len(targets), WIDTH), p.dtype)
    dh[at] = back_h
    dmean = dh @ w["value"].T
    dmean *= inverse
    down = dmean.reshape(x.shape)
    dheat = down @ across
    dheat -= np.einsum("ij,ij->i", dmean, mean).reshape(*x.shape[:2], 1)
    dheat *= heat
    dasked = (dheat @ x).reshape(-1, WIDTH)
    flat = x.reshape(-1, WIDTH)
    dmatch = flat.T @ dasked * np.float32(WIDTH ** -0.5)
    dx = dasked @ _match(w).T
    dx += dh
    dx += (heat.transpose(0, 2, 1) @ down).reshape(-1, WIDTH)
    dx += (dheat.transpose(0, 2, 1) @ asked).reshape(-1, WIDTH)
    whole = {"place": dx.reshape(x.shape).sum(axis=0), "query": dmatch @ w["key"], "key": dmatch.T @ w["query"], "value": mean.T @ dh, "class": p.T @ h}
    order = _order(tokens.ravel())
    return float(loss * each), {**{n: (np.arange(len(d)), d) for n, d in whole.items()},
                                "token": _run_sums(tokens.ravel().take(order), dx.take(order, axis=0)),
                                "node": tuple(map(np.concatenate, zip(*found)))}


class Learner:
    """Weights that learn from one batch of windows after another; steps shrink with the gradients so far (Adagrad)."""

    def __init__(self, start: dict[str, np.ndarray]):
        self.rows = np.concatenate(list(start.values()))
        self.begins = dict(zip(start, np.cumsum([0, *map(len, start.values())])))
        self.weights = {k: self.rows[self.begins[k]:self.begins[k] + len(x)] for k, x in start.items()}  # views
        self.square = np.full_like(self.rows, 1e-12)
        self.changes = np.zeros(len(self.rows))
        self.steps = 0

    def learn(self, tokens: np.ndarray, targets: np.ndarray) -> None:
        at = 0
        while at < len(tokens):
            end = at + min(BATCH, 8 + self.steps)  # small batches first, so that few texts also teach
            slopes = gradients(self.weights, tokens[at:end], targets[at:end])[1]
            rows = np.concatenate([self.begins[k] + found for k, (found, _) in slopes.items()])
            slope = np.concatenate([values for _, values in slopes.values()])
            square = self.square.take(rows, axis=0) + slope * slope
            self.square[rows] = square
            self.rows[rows] = self.rows.take(rows, axis=0) - RATE * slope / np.sqrt(square)
            self.changes[rows] += 1
            self.steps, at = self.steps + 1, end


def _before(ranks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The token before each one; an end token stands before each text."""
    before = np.append(END, ranks)[:len(ranks)]
    before[(np.cumsum(counts) - counts)[counts > 0]] = END
    return before


def training_windows(ranks: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and targets of consecutive windows; every token of every text is a target once, and -1 fills the last window."""
    n = -(-counts // WINDOW)
    begins = np.cumsum(counts) - counts
    index = (np.repeat(begins, n) + ragged(np.zeros(len(n), np.int64), n) * WINDOW)[:, None] + np.arange(WINDOW)
    inside = index < np.repeat(begins + counts, n)[:, None]
    index = np.minimum(index, len(ranks) - 1)
    return _before(ranks, counts)[index], np.where(inside, ranks[index], -1)


def token_scores(w: dict, ranks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The log-probability (nats) of every token of texts that stand one after another.

    Each text's windows start WINDOW - OVERLAP tokens apart.  A token that lies
    in two windows is scored in the later part of the earlier one.
    """
    out = np.zeros(len(ranks), np.float32)
    begins = np.cumsum(counts) - counts
    before = _before(ranks, counts)
    step = WINDOW - OVERLAP
    n = np.where(counts > 0, np.maximum(1, -(-(counts - OVERLAP) // step)), 0)
    nth, owner = ragged(np.zeros(len(n), np.int64), n), np.repeat(np.arange(len(n)), n)
    first, end = begins[owner] + nth * step, (begins + counts)[owner]
    place = np.arange(WINDOW)
    for at in range(0, len(first), SCORED):
        index = first[at:at + SCORED, None] + place
        scored = (index < end[at:at + SCORED, None]) & ((place >= OVERLAP) | (nth[at:at + SCORED, None] == 0))
        x, *_, mean = _attended(w, before[np.minimum(index, len(ranks) - 1)])
        where = index[scored]
        order, code, kind = _falling(ranks[where])
        h = _hidden(w, x, mean).take(np.flatnonzero(scored)[order], axis=0)
        logs = np.log(_class_shares(w, h)[np.arange(len(h)), kind])
        row, *_, odds = _large_trees(w, h, code, kind)
        logs -= np.bincount(row, np.log(1 + odds), len(logs))
        for rows, *_, odds in _small_trees(w, h, code, kind):
            odds += 1
            logs[rows] -= np.log(odds, out=odds) @ np.ones(odds.shape[1], odds.dtype)
        out[where[order]] = logs
    return out


class Subwords:
    """Pieces of words, ranked by their counts."""

    def __init__(self, model: bytes, piece_counts: np.ndarray | None = None):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        if piece_counts is not None:
            self.ranks = np.empty(len(piece_counts) + 1, np.int64)
            self.ranks[np.argsort(-piece_counts, kind="stable")] = np.arange(END + 1, len(self.ranks))
            self.ranks[-1] = END

    def ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = self.model.encode(words.to_pylist(), num_threads=1)
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter(chain.from_iterable(lists), np.int64, int(counts.sum())), counts

    def tokens(self, coded: pa.DictionaryArray, counts: np.ndarray, place: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the tokens of all texts, an end token after each, and tokens per text.

        ``known`` are the ``ids`` of words that needn't be cut again.  ``place``
        finds each word of the dictionary among them; others have their number.
        """
        new = place == len(known[1])
        ids, sizes = (np.concatenate(x) for x in zip(known, self.ids(coded.dictionary.filter(pa.array(new))), ([-1], [1])))
        own = np.append(np.where(new, len(known[1]) - 1 + np.cumsum(new), place), len(sizes) - 1)
        word = own[np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.cumsum(counts), len(own) - 1)]
        size = sizes[word]
        return self.ranks[ids][ragged((np.cumsum(sizes) - sizes)[word], size)], sums_by_run(size.astype(float), counts + 1).astype(np.int64)


def _word_counts(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                found = pc.value_counts(split_words(part, LOWER_BYTES)[0])
                yield pa.record_batch([found.field("values"), found.field("counts")], ["word", "n"])
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _piece_counts(words: DataFrame, model: Broadcast, size: int) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, total = Subwords(model.value), np.zeros(size)
        for batch in batches:
            ids, sizes = subwords.ids(batch["word"])
            total += np.bincount(ids, np.repeat(batch["n"].to_numpy(), sizes), size)
        some = np.flatnonzero(total)
        yield pa.record_batch([some, total[some].astype(np.int64)], ["piece", "n"])
    counts = np.zeros(size)
    for row in words.mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect():
        counts[row.piece] = row.n  # one row per piece of the model
    return counts


def _stored(texts: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of tokens that were stored as the bytes of ``kind``, and how many each text has."""
    data = np.frombuffer(b"".join(texts.to_pylist()), kind)
    return data.astype(np.int64), pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) // kind.itemsize


def _train(texts: DataFrame, kind: np.dtype, frequencies: np.ndarray) -> dict[str, np.ndarray]:
    """Learn from every token once, in as many turns as there are PARTS; ``texts`` has ``tokens`` and their ``turn``.

    After each turn, every row of weights becomes the average over the tasks that
    changed it, weighted by how often they did.
    """
    weights = fresh_weights(frequencies)
    numbers = [f"w{i}" for i in range(WIDTH)]
    for turn in range(PARTS):
        start = texts.sparkSession.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], start=start, turn=turn) -> Iterator[pa.RecordBatch]:
            learner, rng = Learner(start.value), np.random.default_rng(turn)
            for batch in batches:
                for part in slices(batch["tokens"], 1 << 20):
                    inputs, targets = training_windows(*_stored(part, kind))
                    mixed = rng.permutation(len(inputs))  # so that a batch isn't one long text
                    learner.learn(inputs[mixed], targets[mixed])
            at = np.flatnonzero(learner.changes)
            n = learner.changes[at]
            yield pa.record_batch([at, n, *(learner.rows[at] * n[:, None]).T.copy()], ["at", "n", *numbers])

        part = texts.where(F.col("turn") == turn).select("tokens")
        rows = (part.mapInArrow(learn, ", ".join(["at long", "n double", *[f"{c} double" for c in numbers]])).groupBy("at")
                .agg(*[(F.sum(c) / F.sum("n")).cast("float").alias(c) for c in numbers]).toArrow())  # a row per piece or node
        merged = np.concatenate(list(weights.values()))
        merged[rows["at"].to_numpy()] = np.stack([rows[c].to_numpy() for c in numbers], axis=1)
        weights = dict(zip(weights, np.split(merged, np.cumsum([len(x) for x in weights.values()])[:-1])))
    return weights


def with_scores(docs: DataFrame, training, model_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` with n_tokens, n_known, train_tokens, base_score and score in place of the text; they must be new names.

    ``training`` is a condition that selects the rows to learn from.  Texts are
    lower-cased (A-Z) and cut at white space; an end token follows the words.
    ``base_score`` adds log10((c + 1) / (N + V + 1)) over the tokens; ``score``
    is the model's log10 probability of the same words and end.  Null texts
    count as empty: they have only the end token.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    learned = docs.where(training).select(text)
    path = fresh_path(spark, "words")
    _word_counts(learned).write.parquet(path)
    words = spark.read.parquet(path)
    ends = learned.count()
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, v = total + ends, kinds + bool(ends)

    model = open(model_file, "rb").read()
    size = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    counts = _piece_counts(words, spark.sparkContext.broadcast(model), size)
    shared = spark.sparkContext.broadcast((model, counts))
    kind = np.min_scalar_type(size)
    common = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    common_words = pa.concat_arrays([pa.array([], pa.string()), *common["word"].chunks])
    frequent = spark.sparkContext.broadcast((common_words, common["n"].to_numpy(), Subwords(model).ids(common_words)))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, (known, count, cut) = Subwords(*shared.value), frequent.value
        logs = np.append(np.log10(count + 1.0), 0.0)
        for batch in batches:
            for texts in slices(batch, 2 << 20):
                found, counts = split_words(texts, LOWER_BYTES)
                coded = found.dictionary_encode()
                place = pc.fill_null(pc.index_in(coded.dictionary, known), len(known)).to_numpy(zero_copy_only=False)
                ranks, lengths = pieces.tokens(coded, counts, place, cut)
                ends = np.append(0, np.cumsum(lengths * kind.itemsize)).astype(np.int32)
                tokens = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(ranks.astype(kind))])
                at = place[coded.indices.to_numpy(zero_copy_only=False)]
                is_rare = at == len(known)
                rare_ends = np.append(0, np.cumsum(sums_by_run(is_rare.astype(float), counts))).astype(np.int32)
                yield pa.StructArray.from_arrays(
                    [pa.array(counts + 1), pa.array(sums_by_run((~is_rare).astype(float), counts).astype(np.int64)),
                     pa.array(sums_by_run(logs[at], counts)), tokens,
                     pa.ListArray.from_arrays(pa.array(rare_ends), found.filter(pa.array(is_rare)))],
                    ["n_tokens", "n_frequent", "logs", "tokens", "rare"])

    measure = F.arrow_udf(encode, "struct<n_tokens:long,n_frequent:long,logs:double,tokens:binary,rare:array<string>>").asNondeterministic()
    path = fresh_path(spark, "tokens")
    turn = F.when(F.expr(training) if isinstance(training, str) else training, F.pmod(F.xxhash64(text), F.lit(PARTS)))
    docs.withColumns({"_row": F.monotonically_increasing_id(), "_turn": turn, "_m": measure(text)}).drop(text_column).write.parquet(path)
    coded = spark.read.parquet(path)
    frequencies = np.append(ends, np.sort(counts)[::-1]) + 1.0
    weights = spark.sparkContext.broadcast(_train(coded.select(F.col("_turn").alias("turn"), "_m.tokens"), kind, frequencies))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = (_stored(x, kind) for x in slices(batch, 1 << 18))
            yield pa.array(np.concatenate([np.zeros(0), *[sums_by_run(token_scores(weights.value, *x), x[1]) / np.log(10) for x in parts]]))

    path = fresh_path(spark, "scores")
    own = F.arrow_udf(score, "double").asNondeterministic()("_m.tokens")
    coded.withColumn("_score", own).withColumn("_m", F.col("_m").dropFields("tokens")).write.parquet(path)
    scored = spark.read.parquet(path)
    rare = (scored.select("_row", F.explode("_m.rare").alias("word")).join(words, "word").groupBy("_row")
            .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    none = F.lit(0)
    return scored.join(rare, "_row", "left").select(
        *[c for c in docs.columns if c != text_column], F.col("_m.n_tokens").alias("n_tokens"),
        (F.col("_m.n_frequent") + F.coalesce("n_rare", none) + int(ends > 0)).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("_m.logs") + F.coalesce("rare_logs", none) + float(np.log10(ends + 1)) - F.col("_m.n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        F.col("_score").alias("score"))
