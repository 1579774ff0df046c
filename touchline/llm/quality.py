"""Quality classification of documents by supervised subword embeddings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.samples import sample_short_texts
from touchline.sources.storage import cut_lineage

# Learned from up to this many whole texts a label, none longer than this if there are enough.
SAMPLE_TEXTS = 2_000
SAMPLE_TEXT_CHARACTERS = 20_000
BUCKETS = 1 << 14
DIMENSION = 16
NGRAMS = (2, 3, 4)
EPOCHS = 20
BATCH = 64
LEARNING_RATE = 0.5
# A feature has a small share in its text, so embeddings take longer steps than the layer above.
EMBEDDING_STEP = 1_000
BYTES_AT_ONCE = 2_000_000

_MIX = np.uint32(2654435761)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of the texts, as (text number, bucket) arrays: its words, word pairs and character n-grams.

    Texts are hashed as UTF-8 bytes, each between two spaces, with all texts in
    one array; an n-gram that reaches into the next text is left out.
    """
    encoded = [b" " + (text or "").encode("utf-8", "replace") + b" " for text in texts]
    sizes = np.array([len(text) for text in encoded])
    data = np.frombuffer(b"".join(encoded), np.uint8)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    hashed = (data.astype(np.uint32) + np.uint32(1)) * _MIX
    rolled = hashed
    for n in range(2, max(NGRAMS) + 1):
        rolled = (rolled[:-1] ^ (rolled[:-1] >> np.uint32(15))) * np.uint32(31) + hashed[n - 1 :]
        if n in NGRAMS:
            inside = owner[: len(rolled)] == owner[n - 1 :]
            mixed = (rolled + np.uint32(n)) * _MIX
            yield owner[: len(rolled)][inside], (mixed >> np.uint32(32 - BUCKETS.bit_length() + 1))[inside]
    space = _SPACE[data]
    first = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if len(first):
        last = np.flatnonzero(~space[:-1] & space[1:]) + 1
        place = np.arange(len(data), dtype=np.uint32)
        place -= np.repeat(np.append(np.uint32(0), first.astype(np.uint32)), np.diff(np.concatenate([[0], first, [len(data)]])))
        letters = hashed * (place * np.uint32(2) + np.uint32(1)) * (~space)
        words = np.add.reduceat(letters, first, dtype=np.uint32) * _MIX + (last - first).astype(np.uint32)
        yield owner[first], (words * _MIX) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        # A word repeated at once gives the same pair feature whatever the word is.
        pairs = owner[first[1:]] == owner[first[:-1]]
        mixed = ((words[1:] ^ words[:-1]) + np.uint32(7)) * _MIX
        yield owner[first[1:]][pairs], (mixed >> np.uint32(32 - BUCKETS.bit_length() + 1))[pairs]


@dataclass(frozen=True)
class QualityModel:
    """How much each feature speaks for label 1, and the bias.

    The text's mean embedding goes through a linear softmax layer, so an
    embedding's part in the answer is a single number that can be stored.
    """

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each text."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for owner, bucket in features(texts):
            total += np.bincount(owner, self.weights[bucket], minlength=len(texts))
            count += np.bincount(owner, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.maximum(count, 1), -30, 30)))


def train(texts: list[str], labels: np.ndarray, seed: int = 0) -> QualityModel:
    """Fits feature embeddings and a softmax layer by stochastic gradient descent on the log loss."""
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSION)).astype(np.float32)
    output = rng.normal(0, 0.1, (DIMENSION, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    rows = []
    for text in texts:
        buckets = np.concatenate([bucket for _, bucket in features([text])] or [np.zeros(0, np.uint32)])
        found, counts = np.unique(buckets, return_counts=True)
        rows.append((found, (counts / max(1, len(buckets))).astype(np.float32)))
    steps = EPOCHS * -(-len(texts) // BATCH)
    done = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for begin in range(0, len(order), BATCH):
            rate = LEARNING_RATE * (1 - done / steps)
            done += 1
            batch = order[begin : begin + BATCH]
            shares = np.zeros((len(batch), BUCKETS), np.float32)
            for row, at in enumerate(batch):
                shares[row, rows[at][0]] = rows[at][1]
            means = shares @ embeddings
            logits = means @ output + bias
            chances = np.exp(logits - logits.max(1, keepdims=True))
            chances /= chances.sum(1, keepdims=True)
            chances[np.arange(len(batch)), labels[batch]] -= 1
            embeddings -= EMBEDDING_STEP * rate * (shares.T @ (chances @ output.T)) / len(batch)
            output -= rate * means.T @ chances / len(batch)
            bias -= rate * chances.mean(0)
    difference = output[:, 1] - output[:, 0]
    return QualityModel((embeddings @ difference).astype(np.float32), float(bias[1] - bias[0]))


def learn_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id", text_column: str = "text"
) -> QualityModel | None:
    """A model from the documents that ``labels`` marks 0 or 1; None unless both labels occur.

    Learns from a bounded sample: for each value, ``SAMPLE_TEXTS`` whole texts of at
    most ``SAMPLE_TEXT_CHARACTERS`` characters, and if there are few of them, the
    shortest longer ones.
    """
    marked = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).withColumn("size", F.length("text"))
    # Only ids and lengths are joined with all labels; texts are read for the rows chosen.
    sizes = cut_lineage(texts.select("id", "size").join(marked, "id"))
    chosen = sample_short_texts(sizes, "label", SAMPLE_TEXTS, "id", "size", SAMPLE_TEXT_CHARACTERS)
    found = texts.join(F.broadcast(chosen.distinct()), ["id", "size"])
    sample = sorted((row.text, row.label) for row in found.select("text", "label").collect())
    labels = np.array([label for _, label in sample], int)
    return train([text for text, _ in sample], labels) if len(set(labels.tolist())) == 2 else None


def score_quality(text: Column, docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with column ``score``, the probability of label 1 from the whole ``text``.

    An existing column ``score`` is replaced. NULL and empty texts are scored as
    texts without words; without a model every score is 0.5. Repeated rows get
    the same score.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.withColumn("score", F.lit(0.0)).withColumn("_text", text.cast("string"))
    schema = T.StructType([field for field in rows.schema if field.name != "_text"])
    place = schema.names.index("score")

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            scores, texts, held = [np.zeros(0)], [], 0
            for value in table.column(len(schema)):
                texts.append(value.as_py())
                held += len(texts[-1] or "")
                if held >= BYTES_AT_ONCE:
                    scores.append(shared.value.score(texts))
                    texts, held = [], 0
            if texts:
                scores.append(shared.value.score(texts))
            columns = table.columns[: len(schema)]
            columns[place] = pa.array(np.concatenate(scores))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(batches, schema)
