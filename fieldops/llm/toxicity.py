"""Toxicity of texts from averaged subword embeddings.

Every run of a few words is a bag of character n-grams.  The bag's embeddings
are averaged and go through a linear softmax; both are trained together in
numpy.  A text is as toxic as its worst run, so a few words weigh the same in a
short text and in a long one, and a misspelt word still shares most n-grams
with the words seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.words import IS_SPACE, LOWER, text_slices

# Lengths of n-grams in bytes; a word's first and last ones include the space.
SIZES = (4, 5, 6)
BUCKET_BITS = 19
DIMENSIONS = 12
RUN_WORDS = 4

# At most this many labelled texts of each class are taken to fit the model, and
# at most this many bytes; texts that no longer fit in are passed over.
TRAINING_TEXTS = 2500
TRAINING_BYTES = 10_000_000
EPOCHS = 8
BATCH_TEXTS = 250
RATE = 2.0

REJECT_AT = 0.3


@dataclass
class Bags:
    """``buckets[:, i]`` are the n-grams that start at byte ``i`` (-1: none);
    runs of words start at ``run_starts``; text ``t`` has the runs from
    ``run_offsets[t]`` on."""

    buckets: np.ndarray
    run_starts: np.ndarray
    run_sizes: np.ndarray
    run_offsets: np.ndarray


def bags(data: np.ndarray, offsets: np.ndarray) -> Bags:
    """The n-gram bags of the texts ``data[offsets[i]:offsets[i + 1]]``.

    Each text gets a space at both ends.  A text without words has one bag
    without n-grams.
    """
    n = len(offsets) - 1
    spaced = np.insert(LOWER[data], np.repeat(offsets[:-1], 1), 32) if n else data
    spaced = np.append(spaced, np.uint8(32))
    heads = offsets[:-1] + np.arange(n)
    space = IS_SPACE[spaced]
    code = spaced.astype(np.uint32) + np.uint32(1)
    rolled, inner = code.copy(), np.zeros(len(code), bool)
    buckets = np.full((len(SIZES), len(code)), -1, np.int32)
    for size in range(2, max(SIZES) + 1):
        rolled = rolled[:-1] * np.uint32(0x01000193) + code[size - 1:]
        inner = inner[:len(rolled)]
        if size > 2:
            inner = inner | space[size - 2:size - 2 + len(rolled)]
        if size in SIZES:
            hashed = (rolled * np.uint32(0x9E3779B1) ^ np.uint32(size)) >> np.uint32(32 - BUCKET_BITS)
            buckets[SIZES.index(size), :len(rolled)] = np.where(inner, -1, hashed.astype(np.int32))
    first = np.flatnonzero(~space[1:] & space[:-1])
    word_offsets = np.searchsorted(first, np.r_[heads, len(spaced)])
    counts = np.maximum(-(-np.diff(word_offsets) // RUN_WORDS), 1)
    run_offsets = np.r_[0, np.cumsum(counts)]
    place = np.arange(run_offsets[-1]) - np.repeat(run_offsets[:-1], counts)
    at = np.repeat(word_offsets[:-1], counts) + place * RUN_WORDS
    run_starts = np.where(place == 0, np.repeat(heads, counts), np.r_[first, 0][np.minimum(at, len(first))])
    sizes = np.add.reduceat((buckets >= 0).sum(0), run_starts) if len(run_starts) else np.zeros(0, int)
    return Bags(buckets, run_starts, np.maximum(sizes, 1), run_offsets)


def run_logits(b: Bags, table: np.ndarray, bias: float) -> np.ndarray:
    """Log-odds of each run, where ``table`` has what each n-gram adds; its last entry is 0."""
    return np.add.reduceat(table[b.buckets].sum(0), b.run_starts) / b.run_sizes + bias


def text_logits(b: Bags, table: np.ndarray, bias: float) -> np.ndarray:
    return np.maximum.reduceat(run_logits(b, table, bias), b.run_offsets[:-1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(texts: list[str], labels: np.ndarray, weights: np.ndarray, seed: int = 7) -> tuple[np.ndarray, float]:
    """Train on whole texts; returns what each n-gram adds to the log-odds, and the bias.

    In the first epochs every run carries its text's label, which singles out
    n-grams that only toxic texts have.  From then on only the worst run of
    each text does.  With two classes the softmax depends on the difference of
    its weight vectors, so embeddings and softmax are updated through that.
    """
    rng = np.random.default_rng(seed)
    size = 1 << BUCKET_BITS
    embedding = rng.standard_normal((size, DIMENSIONS), np.float32) * np.float32(0.01)
    softmax = rng.standard_normal(DIMENSIONS, np.float32)
    softmax /= np.linalg.norm(softmax)
    seen, bias = np.full(size, 1e-1), 0.0
    order = rng.permutation(len(texts))
    batches = []
    for lo in range(0, len(order), BATCH_TEXTS):
        rows = order[lo:lo + BATCH_TEXTS]
        column = pa.array([texts[i] for i in rows], pa.string())
        batches += [(bags(data, offsets), rows[i:j]) for i, j, data, offsets in text_slices(column)]
    for epoch in range(EPOCHS):
        for b, rows in batches:
            logits = run_logits(b, np.append(embedding @ softmax, 0.0), bias)
            counts = np.diff(b.run_offsets)
            error = np.repeat(labels[rows], counts) - sigmoid(logits)
            weight = np.repeat(weights[rows], counts)
            if epoch < 2:
                weight = weight / np.repeat(counts, counts)
            else:
                worst = np.repeat(np.maximum.reduceat(logits, b.run_offsets[:-1]), counts)
                weight = weight * (logits == worst)
            push = weight * error
            chosen = np.flatnonzero(push)
            ends = np.r_[b.run_starts[1:], b.buckets.shape[1]]
            lengths = (ends - b.run_starts)[chosen]
            at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths - b.run_starts[chosen], lengths)
            grams = b.buckets[:, at]
            share = np.broadcast_to(np.repeat((push / b.run_sizes)[chosen], lengths), grams.shape)
            step = np.bincount(grams[grams >= 0], share[grams >= 0], size)
            seen += step**2
            used = np.flatnonzero(step)
            step = (step[used] * RATE / np.sqrt(seen[used])).astype(np.float32)
            turn = step @ embedding[used]
            embedding[used] += np.outer(step, softmax)
            softmax += np.float32(0.01) * turn
            bias += RATE * push.sum() / len(rows)
    return np.append(embedding @ softmax, 0.0).astype(np.float32), float(bias)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts to learn from (``toxic, weight, text``): up to ``TRAINING_TEXTS``
    labelled documents of each class, chosen by hash, with weights that restore
    the classes' shares among all labelled ones."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    chosen = [known.where(F.col("toxic") == row.toxic).orderBy(F.xxhash64("doc_id", F.lit(3)), "doc_id").limit(TRAINING_TEXTS)
              .withColumn("weight", F.lit(row["count"] / min(row["count"], TRAINING_TEXTS)))
              for row in known.groupBy("toxic").count().orderBy("toxic").collect()]
    chosen = chosen[0].unionByName(chosen[-1]).distinct() if chosen else known.withColumn("weight", F.lit(1.0))
    return (docs.join(F.broadcast(chosen), "doc_id").repartition(1).sortWithinPartitions(F.xxhash64("doc_id", F.lit(3)), "text", "toxic")
            .select("toxic", "weight", F.coalesce("text", F.lit("")).alias("text")))


def trained(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """The model fitted to the labelled texts.  One task trains it, so neither the
    texts nor the embeddings take room on the driver."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, weights, texts, room = [], [], [], {0: TRAINING_BYTES, 1: TRAINING_BYTES}
        for batch in batches:
            for label, weight, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                size = len(text.encode())
                if size <= room[label]:
                    room[label] -= size + 1
                    toxic.append(label)
                    weights.append(weight)
                    texts.append(text)
        if texts:
            weights = np.array(weights)
            table, bias = fit(texts, np.array(toxic, float), weights / weights.mean())
            yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()]), pa.array([bias])], ["table", "bias"])

    model = labelled_texts(docs, labels).mapInArrow(train, "table binary, bias double").collect()
    if not model:
        return np.zeros((1 << BUCKET_BITS) + 1, np.float32), -1.0
    return np.frombuffer(model[0].table, np.float32), model[0].bias


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   learn_from: Column | None = None) -> DataFrame:
    """Score every whole text from 0 to 1 after learning from ``labels`` (doc_id, toxic).

    ``learn_from`` is a condition on ``labels`` that says which rows may be
    learnt from.  Returns one row per input row: ``row`` (a struct of all its
    columns as they were) and ``score``.  Null, empty and wordless texts get
    the model's base score.  Labels other than 0 and 1 are passed over; without
    any label every score is 0.5 or less and says nothing.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    plain = whole.select(F.col(f"row.`{id_col}`").alias("doc_id"), F.col(f"row.`{text_col}`").alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(trained(plain, labels if learn_from is None else labels.where(learn_from)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                score = sigmoid(text_logits(bags(data, offsets), *model.value).astype(float))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(score, pa.float64())], ["row", "score"])

    schema = whole.schema.add("score", "double")
    return whole.select("row", f"row.`{text_col}`").mapInArrow(scored, schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_toxicity(docs.select("doc_id", "text"), labels, learn_from=~held_out)
    return scored.select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= REJECT_AT).cast("int").alias("predicted"))
