"""Token ids of many texts, and a cache of token counts by content digest."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.hot_keys import left_join_spread
from fieldops.llm.words import CASED_CODES, LOWER_CODES, Words, find_words, text_slices
from fieldops.session import new_work_dir
from fieldops.sources.store import append_new, read_increments

# Distinct words a Python worker remembers (some 100 MB); beyond them it forgets
# those that came in one slice of the texts only.
REMEMBERED_WORDS = 2_000_000

# ASCII letters and digits, and marks that never belong to the same token.
PLAIN, ENDS_RUN = np.zeros(256, bool), np.zeros(256, bool)
PLAIN[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
ENDS_RUN[list(b".,;:!?")] = True

TOKEN_LIMIT = 2048

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


class Encoder(Protocol):
    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, where each text's ids start and end) of the texts ``data[offsets[i]:offsets[i + 1]]``."""


class WordEncoder:
    """Encodes word by word, each distinct word once.

    For tokenizers that drop white space and never join what it separates, a
    text's ids are those of its words in order.  Marks after a letter or digit
    start a token, so they count as words of their own.  Case only matters to
    special tokens' strings.  Known words are kept as sorted hashes with the
    place of their ids in one array.
    """

    # Stands between words that are encoded together; it is one token by itself.
    SEPARATOR = "^"
    LINE_WORDS = 64

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer
        [self.separator_id] = tokenizer.encode(self.SEPARATOR, add_special_tokens=False).ids
        self.forget(np.zeros(0, bool))

    def forget(self, kept: np.ndarray) -> None:
        """Drop all known words but those ``kept``."""
        if not kept.any():
            self.hashes, self.starts, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
            self.lengths, self.repeated = np.zeros(0, np.int64), np.zeros(0, bool)
            return
        self.ids = self.gather(np.flatnonzero(kept))
        self.hashes, self.lengths = self.hashes[kept], self.lengths[kept]
        self.starts, self.repeated = np.cumsum(self.lengths) - self.lengths, np.zeros(len(self.hashes), bool)

    def gather(self, words: np.ndarray) -> np.ndarray:
        """The ids of known words, one after another."""
        lengths = self.lengths[words]
        ends = np.cumsum(lengths)
        return self.ids[np.repeat(self.starts[words] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        special = b"<|" in data.tobytes()
        marks = np.flatnonzero(ENDS_RUN[data[1:]] & PLAIN[data[:-1]]) + 1
        words = find_words(data, offsets, CASED_CODES if special else LOWER_CODES, marks)
        hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > REMEMBERED_WORDS:
            self.forget(self.repeated if self.repeated.sum() < REMEMBERED_WORDS // 2 else np.zeros(0, bool))
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        if len(self.hashes):
            known = self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes
        self.repeated[at[known]] = True
        if not known.all():
            self.learn(words, hashes[~known], first[~known], at[~known])
            at = np.searchsorted(self.hashes, hashes)
        found = at[which]
        return self.gather(found), np.r_[0, np.cumsum(self.lengths[found])][words.offsets]

    def learn(self, words: Words, hashes: np.ndarray, first: np.ndarray, at: np.ndarray) -> None:
        """Encode new words, found at ``first``, and put them in before ``at``."""
        data = words.data.tobytes()
        new = [data[i:j].decode() for i, j in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
        alone = [i for i, word in enumerate(new) if self.SEPARATOR in word]
        apart = [e.ids for e in self.tokenizer.encode_batch_fast([new[i] for i in alone], add_special_tokens=False)]
        for i in alone:
            new[i] = ""
        between = f" {self.SEPARATOR} "
        lines = [between.join(new[i:i + self.LINE_WORDS]) + between for i in range(0, len(new), self.LINE_WORDS)]
        encoded = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), np.uint32)
        ends = np.flatnonzero(ids == self.separator_id)
        starts = np.r_[0, ends[:-1] + 1]
        lengths = ends - starts
        for i, own in zip(alone, apart, strict=True):
            starts[i], lengths[i] = len(ids), len(own)
            ids = np.r_[ids, np.array(own, np.uint32)]
        self.starts = np.insert(self.starts, at, starts + len(self.ids))
        self.lengths, self.hashes = np.insert(self.lengths, at, lengths), np.insert(self.hashes, at, hashes)
        self.repeated, self.ids = np.insert(self.repeated, at, False), np.concatenate([self.ids, ids])


class TextEncoder:
    """Encodes whole texts with ``encode``, a function from texts to lists of ids."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]) -> None:
        self.encode = encode

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        blob = data.tobytes()
        ids = self.encode([blob[i:j].decode() for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)])
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.r_[0, np.cumsum([len(i) for i in ids], dtype=np.int64)]


def splits_at_white_space(model: dict) -> bool:
    """Whether the tokenizer marks word ends and keeps only what its split
    pattern matches, so that no token holds or depends on white space."""
    steps = (model.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return bool(model["model"].get("end_of_word_suffix")) and any(
        s.get("type") == "Split" and s.get("behavior") == "Removed" and s.get("invert") for s in steps)


_ENCODERS: dict[str, Encoder] = {}


def encoder(content: bytes, kind: str) -> Encoder:
    """The encoder of a tokenizer file's content, made once per Python worker.

    ``kind`` is the file's ending: ``.json`` or ``.model``.
    """
    key = hashlib.sha256(content).hexdigest()
    if key not in _ENCODERS:
        if kind == ".json":
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(content.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            model = json.loads(content)
            _ENCODERS[key] = WordEncoder(tokenizer) if splits_at_white_space(model) else TextEncoder(
                lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        elif kind == ".model":
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_proto=content)
            _ENCODERS[key] = TextEncoder(lambda texts: pieces.encode(texts, num_threads=1))
        else:
            raise ValueError(f"no tokenizer library for files ending in {kind!r}")
    return _ENCODERS[key]


def encoded_slices(column: pa.Array, encode: Encoder) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, ids, where each row's ids start and end); null is an empty text."""
    for lo, hi, data, offsets in text_slices(column):
        yield lo, hi, *encode(data, offsets)


def load_tokenizer(spark: SparkSession, path: str):
    """(broadcast file content, its kind, version digest).  A tokenizer file has
    a fixed size of a few megabytes, whatever the corpus."""
    with open(path, "rb") as f:
        content = f.read()
    return spark.sparkContext.broadcast(content), os.path.splitext(path)[1], hashlib.sha256(content).hexdigest()


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str,
                 id_col: str = "doc_id", text_col: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """Token counts of whole texts, encoding only content not counted before.

    Returns one row per input row: ``doc_id, n_bytes, n_tokens, over_limit``.
    Counts are kept in ``cache_dir`` by digest of the content and of the
    tokenizer file, so a rerun, a grown corpus or a second copy of a text costs
    a join.  A null text is empty and has no tokens; rows without an id and
    repeated rows are counted like any other.  Other columns are not looked at.
    """
    spark = docs.sparkSession
    model, kind, version = load_tokenizer(spark, tokenizer_path)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.unhex(F.sha2("text", 256)))
    stored = new_work_dir(spark, "token-counts")
    texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content").write.parquet(stored)
    digests = spark.read.parquet(stored)
    cache = read_increments(spark, cache_dir, CACHE_SCHEMA).where(F.col("tokenizer") == version)
    misses = (digests.groupBy("content").agg(F.min("doc_id").alias("first_id"))
              .join(cache, "content", "left_anti").withColumnRenamed("content", "missing"))
    to_count = texts.join(misses.hint("shuffle_hash"),
                          (F.col("content") == F.col("missing")) & F.col("doc_id").eqNullSafe(F.col("first_id")),
                          "left_semi").select("content", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model.value, kind)
        for batch in batches:
            for lo, hi, _, ends in encoded_slices(batch.column(1), encode):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array([version] * (hi - lo)), pa.array(np.diff(ends))],
                    ["content", "tokenizer", "n_tokens"])

    append_new(to_count.mapInArrow(counted, CACHE_SCHEMA), cache_dir, ["content"], CACHE_SCHEMA, check_existing=False)
    counts = (read_increments(spark, cache_dir, CACHE_SCHEMA).where(F.col("tokenizer") == version)
              .groupBy("content").agg(F.min("n_tokens").alias("n_tokens")))
    return (left_join_spread(digests, counts, ["content"], "doc_id")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, with a cache of this run's own."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                        new_work_dir(spark, "token-counts"))
