"""Text classification by averaged word and character n-gram vectors, learned with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.rows import plain_text
from matchcast.llm.word_hashes import WordHasher, in_small_groups, mixed

#: Hashed features, vector length, and the character n-grams beside whole words.
BUCKETS = 1 << 15
SIZE = 8
NGRAMS = (2, 3, 4)
#: Labelled documents that the model is fitted on at most.
SAMPLE = 4000
EPOCHS, RATE = 10, 0.2
#: Feature vectors move so much faster than the output layer: each has a small share of its document.
GAIN = 50


@dataclass(frozen=True)
class SubwordModel:
    """Learned vectors: a document's is the mean of its features', a softmax over ``output`` gives classes."""

    vectors: np.ndarray  # BUCKETS x SIZE
    output: np.ndarray  # SIZE x 2
    bias: np.ndarray  # 2

    def margins(self) -> np.ndarray:
        """What each feature adds to class 1's lead over class 0, before averaging."""
        return self.vectors @ (self.output[:, 1] - self.output[:, 0])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, text, label) of at most ``sample`` rows of ``labels`` with 0 or 1, chosen by a hash of doc_id.

    The chosen ids are few enough to send to every task, so no text is shuffled.
    """
    chosen = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("labelled_id"), "label").limit(sample)
    texts = docs.select("doc_id", plain_text().alias("text"))
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "label")


def fit(labelled: DataFrame) -> SubwordModel:
    """Fit on rows of (doc_id, text, label), label 0 or 1; take a bounded sample.

    Each row reaches the driver as at most BUCKETS feature shares, however
    long its text is. Without any row the model scores 0.5 everywhere.
    """
    rows = labelled.select(F.xxhash64("doc_id", "text").alias("key"), "text", "label").mapInPandas(_bags, "key long, label int, buckets array<int>, shares array<float>").toArrow()
    rows = rows.sort_by([("key", "ascending"), ("label", "ascending")])  # tasks end in any order
    buckets, shares = (rows[name].combine_chunks() for name in ("buckets", "shares"))
    return _descend(
        [(buckets[i].values.to_numpy(), shares[i].values.to_numpy()) for i in range(len(rows))], rows["label"].to_numpy())


def score(texts: DataFrame, model: SubwordModel, column: str = "score") -> DataFrame:
    """Add each row's probability of label 1, from its whole text.

    Null and empty texts have no feature and get the probability of the
    model's bias. ``column`` is replaced if the input has it.
    """
    margins, bias = model.margins().astype(np.float32), float(model.bias[1] - model.bias[0])

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for text in batches:
            yield pd.Series(np.concatenate([[], *(
                _probabilities(text.iloc[part].tolist(), margins, bias) for part in in_small_groups(text.str.len()))]))

    return texts.withColumn(column, probability(plain_text()))


def _probabilities(texts: list[str], margins: np.ndarray, bias: float) -> np.ndarray:
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for feature, owner in _features(texts):
        total += np.bincount(owner, margins[feature], len(texts))
        count += np.bincount(owner, minlength=len(texts))
    return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + bias)))


def _features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bucket, text) of every feature: the words, and n-grams of bytes within a word and its edges."""
    words, counts = _hasher()(texts)
    yield _bucket(words, 0), np.repeat(np.arange(len(texts)), counts)
    parts = [b" " + " ".join(text.split()).encode("utf-8", "replace") + b" " for text in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    space, value = data == 32, np.zeros(len(data), np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        value = value[: max(0, len(data) - n + 1)] * np.uint64(256) + data[n - 1 :]
        if n in NGRAMS:
            within = ~(space[: len(value)] & space[n - 1 :])
            for k in range(1, n - 1):
                within &= ~space[k : k + len(value)]
            yield _bucket(value[within], n), owner[: len(value)][within]


@cache
def _hasher() -> WordHasher:
    return WordHasher()


def _bucket(value: np.ndarray, n: int) -> np.ndarray:
    return (mixed(value + np.uint64(n << 56)) % np.uint64(BUCKETS)).astype(np.int64)


def _bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's features as shares of all its features."""
    for batch in batches:
        bags = []
        for text in batch["text"]:
            count = np.zeros(BUCKETS)
            for feature, _ in _features([text]):
                count += np.bincount(feature, minlength=BUCKETS)
            used = np.flatnonzero(count)
            bags.append((used.astype(np.int32), (count[used] / max(count.sum(), 1)).astype(np.float32)))
        yield pd.DataFrame({"key": batch["key"], "label": batch["label"], "buckets": [b for b, _ in bags], "shares": [s for _, s in bags]})


def _descend(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> SubwordModel:
    """Stochastic gradient descent on the log loss, one document at a time, with a falling rate."""
    random = np.random.default_rng(7)
    vectors = random.uniform(-1, 1, (BUCKETS, SIZE)) / SIZE
    output, bias = np.zeros((SIZE, 2)), np.zeros(2)
    steps, step = max(1, EPOCHS * len(bags)), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(bags)):
            rate = RATE * (1 - step / steps)
            used, share = bags[i]
            hidden = share @ vectors[used]
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= rate * np.outer(hidden, error)
            bias -= rate * error
            vectors[used] -= rate * GAIN * share[:, None] * back
            step += 1
    return SubwordModel(vectors, output, bias)
