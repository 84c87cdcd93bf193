"""Score documents for toxicity with two Kneser-Ney word models.

One model is learned from toxic and one from ordinary labelled documents.  Both
back off from word pairs to single words and from there to counts they share,
so an expression too rare to tell anything scores alike under both.  A
document's evidence is the difference of its two log-likelihoods per word, and
a logistic curve, fitted on labelled documents the models have not seen, turns
it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritab.llm.texts import WORD_BYTES, slices, split_words, sums_by_run

DISCOUNT = 0.75
#: Expressions less than this many times as frequent in one class as in the other tell nothing.
LEAST_RATIO = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Per class (row 0 ordinary, row 1 toxic): word and word-pair probabilities."""

    words: pa.Array
    word_p: np.ndarray  # class x (words + 1); the last is any other word
    backoff: np.ndarray  # words + 1; the share of a history that is left to single words
    pair_keys: np.ndarray  # sorted: history * (words + 1) + word
    pair_p: np.ndarray  # class x pairs, the discounted part
    curve: np.ndarray  # logistic weights of _features

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Summed log-likelihood difference (toxic less ordinary) and word count of each text."""
        words, counts = split_words(texts, WORD_BYTES)
        coded = words.dictionary_encode()
        other = len(self.words)
        ids = pc.fill_null(pc.index_in(coded.dictionary, self.words), other).to_numpy(zero_copy_only=False).astype(np.int64)
        word = ids[coded.indices.to_numpy(zero_copy_only=False)]
        history = np.concatenate([[other], word[:-1]])[:len(word)]
        starts = np.cumsum(counts) - counts
        history[starts[counts > 0]] = other
        at = np.minimum(np.searchsorted(self.pair_keys, history * (other + 1) + word), max(len(self.pair_keys) - 1, 0))
        p = self.backoff[history] * self.word_p[:, word]
        if len(self.pair_keys):
            known = np.flatnonzero(self.pair_keys[at] == history * (other + 1) + word)
            p[:, known] += self.pair_p[:, at[known]]
        return sums_by_run(np.log(p[1]) - np.log(p[0]), counts), counts

    def score(self, texts: pa.Array) -> np.ndarray:
        total, counts = self.evidence(texts)
        return 1 / (1 + np.exp(-np.clip(_features(total, counts) @ self.curve, -30, 30)))


def _features(total: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Evidence per word, and per square root of words, which weighs long texts' steadier means."""
    n = np.maximum(counts, 1)
    return np.column_stack([np.ones(len(n)), np.tanh(8 * total / n), np.tanh(total / np.sqrt(n) / 4)])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Newton's method for a logistic curve; the ridge keeps separable classes finite."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), grad)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _discounted(counts: np.ndarray, size: np.ndarray, share: np.ndarray, least_count: int) -> np.ndarray:
    """The discounted relative frequency in each class (row), from shared counts where it is rare.

    The discount is dealt out by class size, so what is as common in both
    classes scores alike.  An expression is rare if the smaller class neither
    has nor should have it ``least_count`` times.  One whose frequencies differ
    by less than LEAST_RATIO is taken as equally common too: it tells the
    language or subject of a text rather than its tone.
    """
    both = counts.sum(axis=0)
    small = int(np.argmin(share[:, 0]))
    rare = np.maximum(counts[small], both * share[small]) < least_count
    own = np.maximum(counts - DISCOUNT * share, 0) / np.maximum(size, 1)
    pooled = np.maximum(both - DISCOUNT, 0) / np.maximum(size.sum(axis=0), 1)
    alike = np.abs(np.diff(np.log(own + 1e-12), axis=0))[0] < np.log(LEAST_RATIO)
    return np.where(rare | alike, pooled, own)


def _pair_counts(labelled: DataFrame) -> DataFrame:
    """history, word, ordinary, toxic: in how many documents of each class a word followed another.

    An expression counts once per document, so one text that repeats itself
    doesn't pass for common use.  Each task adds up what it has read first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch["text"]):
                toxic = batch["toxic"].slice(at, len(texts)).to_numpy(zero_copy_only=False).astype(bool)
                at += len(texts)
                words, counts = split_words(texts, WORD_BYTES)
                coded = words.dictionary_encode()
                word, kinds = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), len(coded.dictionary)
                history = np.append(kinds, word)[:len(word)]
                history[(np.cumsum(counts) - counts)[counts > 0]] = kinds
                pair, which = np.unique(history * (kinds + 1) + word, return_inverse=True)
                doc = np.repeat(np.arange(len(texts)), counts)
                once = np.unique(doc * len(pair) + which)
                is_toxic = toxic[once // max(len(pair), 1)]
                seen = [np.bincount((once % max(len(pair), 1))[x], minlength=len(pair)) for x in (~is_toxic, is_toxic)]
                names = pa.concat_arrays([coded.dictionary, pa.array([""])])
                yield pa.record_batch([names.take(pa.array(pair // (kinds + 1))), names.take(pa.array(pair % (kinds + 1))),
                                       *map(pa.array, seen)], ["history", "word", "ordinary", "toxic"])

    return (labelled.select("text", "toxic").mapInArrow(count, "history string, word string, ordinary long, toxic long")
            .groupBy("history", "word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 40_000, least_count: int = 10) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0/1) covers.

    Rows with a null id, text or label are left out; a document labelled twice
    is toxic if either label says so.

    ``max_documents`` bounds the labelled documents used, taken by a hash of
    their id, and so the model too.  Words and pairs seen in fewer than
    ``least_count`` documents get the shared backoff probability in both
    classes.  Four fifths of the documents feed the counts, the rest the
    logistic curve.  With no labelled documents of a class, every text scores 0.
    """
    spark = docs.sparkSession
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
              .agg(F.max("toxic").cast("long").alias("toxic")).withColumn("draw", F.xxhash64("doc_id"))
              .orderBy("draw", "doc_id").limit(max_documents))
    # At most max_documents ids: sent to every task, so that no text is shuffled.
    sample = (docs.where("text is not null").join(F.broadcast(chosen), "doc_id")
              .select("text", "toxic", (F.pmod("draw", F.lit(5)) == 0).alias("fitting")))

    pairs = _pair_counts(sample.where("not fitting")).persist()
    try:
        singles = pairs.groupBy("word").agg(
            F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"), F.count("*").alias("contexts"))
        totals = singles.agg(F.sum("ordinary"), F.sum("toxic"), F.sum("contexts"), F.count("*")).first()
        histories = pairs.groupBy(F.col("history").alias("word")).agg(
            F.sum("ordinary").alias("after_ordinary"), F.sum("toxic").alias("after_toxic"),
            F.count("*").alias("following"))
        seen = F.col("ordinary") + F.col("toxic")
        words = (singles.where(seen >= least_count)
                 .join(histories, "word", "left").na.fill(0).toPandas().sort_values("word", ignore_index=True))
        common = pairs.where(seen >= least_count).where("history != ''").toPandas()
    finally:
        pairs.unpersist()
    if not totals[0] or not totals[1]:
        return ToxicityModel(pa.array([], pa.string()), np.ones((2, 1)), np.ones(1), np.zeros(0, np.int64),
                             np.zeros((2, 0)), np.array([-30.0, 0, 0]))

    size = np.array([[totals[0]], [totals[1]]], float)
    share = size / size.sum()
    lower = np.append((words.contexts + 0.5) / (totals[2] + 0.5 * totals[3] + 1), 1 / (totals[2] + 1))
    left = DISCOUNT * totals[3] / size.sum()
    counts = np.column_stack([words[["ordinary", "toxic"]].to_numpy(float).T, np.zeros(2)])
    word_p = _discounted(counts, size, share, least_count) + left * lower

    after = np.column_stack([words[["after_ordinary", "after_toxic"]].to_numpy(float).T, np.zeros(2)])
    following = np.append(words.following, 0)
    backoff = np.where(after.sum(axis=0) > 0, np.minimum(DISCOUNT * following / np.maximum(after.sum(axis=0), 1), 1), 1)
    index = {w: i for i, w in enumerate(words.word)}
    kept = common[common.history.isin(index) & common.word.isin(index)]
    first, second = kept.history.map(index).to_numpy(np.int64), kept.word.map(index).to_numpy(np.int64)
    keys = first * (len(words) + 1) + second
    order = np.argsort(keys)
    pair_p = _discounted(kept[["ordinary", "toxic"]].to_numpy(float).T, after[:, first], share, least_count)
    model = ToxicityModel(pa.array(words.word, pa.string()), word_p, backoff, keys[order], pair_p[:, order], np.zeros(3))

    shown = spark.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, n = shown.value.evidence(batch["text"])
            yield pa.record_batch([batch["toxic"], pa.array(total), pa.array(n)], ["toxic", "total", "n"])

    fitted = sample.where("fitting").select("text", "toxic").mapInArrow(measure, "toxic long, total double, n long").toPandas()
    if fitted.toxic.nunique() < 2:
        curve = np.array([-2.0, 4.0, 2.0])
    else:
        curve = _logistic(_features(fitted.total.to_numpy(), fitted.n.to_numpy()), fitted.toxic.to_numpy(float))
    return ToxicityModel(model.words, model.word_p, model.backoff, model.pair_keys, model.pair_p, curve)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", column: str = "toxicity") -> DataFrame:
    """``docs`` with a probability (0 to 1) of being toxic, for every row.

    Null and empty texts carry no evidence and score as the curve does at
    zero.  ``column`` must be a new name; all other columns stay as they are.
    """
    shown = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([shown.value.score(x) for x in slices(texts, 1 << 20)] or [np.zeros(0)]))

    return docs.withColumn(column, F.arrow_udf(score, "double").asNondeterministic()(F.col(text_column)))
