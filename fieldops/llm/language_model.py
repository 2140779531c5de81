"""Scoring texts with a hierarchical Pitman-Yor language model.

A word's probability depends on the word before it: every word has a
restaurant of what follows it, and so has the start of a text.  All share the
unigram restaurant as their parent, whose base is uniform over the vocabulary
and one unknown word.  How customers share tables is sampled by Gibbs sweeps,
and predictive probabilities are averaged over the last of them.

The corpus is read once, in chunks.  A chunk sends each part of the vocabulary
one packed message with its distinct pairs of words and their counts, so a
frequent pair costs a few bytes a chunk, and gets back one packed answer with
probabilities.  A part holds its words' customers in all restaurants.  What a
restaurant holds in all parts is added up at its home, found by hash, after
every sweep; only the totals of the unigram restaurant pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.words import find_words, text_slices
from fieldops.session import new_work_dir

CHUNK_TOKENS = 1_000_000
# Chunks for each part of the vocabulary, so that parts stay of one size as the corpus grows.
CHUNKS_PER_PART = 3
SWEEPS = 4
AVERAGED = 2
STRENGTH = 1.0

# Ends every text, and so is also what comes before the first word of one.
END = np.uint64(0x5DEECE66D1234567)

# A restaurant's name is the first 40 bits of its word's hash.  Among a million
# words two may share one by chance.
NAME_SHIFT = np.uint64(24)

_CHUNKS = "chunk long, doc_ids array<long>, held_out array<boolean>, lengths binary, words binary, tokens binary"
_PAIRS = "chunk long, part int, words binary, names binary, pairs binary, counts binary"
_TALLIES = "part int, measures array<double>, sent array<struct<home: int, names: binary, sums: binary>>"
_TOTALS = "part int, turn int, home int, sums binary"
_REPLIES = "chunk long, part int, scores binary, known binary"

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 as narrow as they can be, byte by byte of each, compressed."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"u{width}").view(np.uint8).reshape(len(values), width).T
    return np.array([len(values), width]).tobytes() + (pa.compress(planes.tobytes(), "zstd", asbytes=True) if len(values) else b"")


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    n, width = np.frombuffer(data[:16], np.int64).tolist()
    if not n:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data[16:], n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(f"u{width}")[:, 0].astype(kind)


def pack_names(names: np.ndarray) -> bytes:
    """Names of restaurants in rising order, kept as steps without the bits that all lack."""
    return pack(np.diff(names >> NAME_SHIFT, prepend=np.uint64(0)))


def unpack_names(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64)) << NAME_SHIFT


def pack_pairs(words: np.ndarray, names: np.ndarray, pairs: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Pairs are ``word * len(names) + name`` in rising order, kept as steps."""
    return {"words": pack(words), "names": pack_names(names), "pairs": pack(np.diff(pairs, prepend=0)), "counts": pack(counts)}


def unpack_pairs(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, names, and the places in them of each pair's word and the word before."""
    words, names = unpack(row["words"], np.uint64), unpack_names(row["names"])
    return words, names, *np.divmod(np.cumsum(unpack(row["pairs"])), max(len(names), 1))


@dataclass
class Root:
    """Customers and tables of the unigram restaurant, words known, and the discounts of the two levels."""

    customers: float
    tables: float
    vocabulary: float
    discounts: tuple[float, float]


@dataclass
class Totals:
    """Customers and tables of each restaurant that a part knows, and their parent."""

    customers: np.ndarray
    tables: np.ndarray
    root: Root


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Sample at how many tables each dish's customers sit.

    They come one after another and open a table with weight ``new_table``,
    or join those there with the weight of their guests less the discount.
    Past the first sixteen they come in parties of a sixteenth of those seated,
    so the work grows with the logarithm of the count.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    rows = np.flatnonzero(customers > 1)
    seated = np.ones(len(rows), np.int64)
    while len(rows):
        party = np.minimum(np.maximum(seated // 16, 1), customers[rows] - seated)
        a = new_table[rows]
        tables[rows] += rng.binomial(party, a / (seated - discount * tables[rows] + a))
        seated += party
        more = seated < customers[rows]
        rows, seated = rows[more], seated[more]
    return tables


@dataclass
class Part:
    """A share of the vocabulary with its customers by restaurant.

    ``names`` are the words that restaurants follow, also those whose guests
    are all in other parts; ``context`` is a place in it.
    """

    words: np.ndarray
    names: np.ndarray
    word: np.ndarray
    context: np.ndarray
    count: np.ndarray
    seed: int

    @classmethod
    def read(cls, row: dict) -> Part:
        return cls(*unpack_pairs(row), unpack(row["counts"]), row["part"])

    def sweeps(self, history: list[Totals]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Totals]]:
        """Replay the Gibbs sweeps: (tables, the parent's customers and tables, totals before)."""
        n = len(self.words)
        tables = np.minimum(self.count, 1)
        root = np.bincount(self.word, tables, n).astype(np.int64)
        root_tables = np.minimum(root, 1)
        for turn, totals in enumerate(history):
            rng = np.random.default_rng([self.seed, turn])
            discounts = totals.root.discounts
            parent = root_probability(root, root_tables, totals.root)
            mass = STRENGTH + discounts[0] * totals.tables
            tables = seat(self.count, mass[self.context] * parent[self.word], discounts[0], rng)
            root = np.bincount(self.word, tables, n).astype(np.int64)
            root_tables = seat(root, np.full(n, root_base(totals.root)), discounts[1], rng)
            yield tables, root, root_tables, totals


def root_base(r: Root) -> float:
    return (STRENGTH + r.discounts[1] * r.tables) / (r.vocabulary + 1)


def root_probability(customers: np.ndarray, tables: np.ndarray, r: Root) -> np.ndarray:
    return (customers - r.discounts[1] * tables + root_base(r)) / (r.customers + STRENGTH)


def probability(count: np.ndarray, tables: np.ndarray, context: np.ndarray, parent: np.ndarray, t: Totals) -> np.ndarray:
    mass = STRENGTH + t.root.discounts[0] * t.tables
    return (count - t.root.discounts[0] * tables + mass[context] * parent) / (t.customers[context] + STRENGTH)


def home_of(words: np.ndarray, parts: int) -> np.ndarray:
    """The part of each word; it never falls as hashes rise."""
    return ((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def runs(homes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(home, first, end) of each run in sorted homes."""
    found, first = np.unique(homes, return_index=True)
    return zip(found.tolist(), first.tolist(), [*first[1:].tolist(), len(homes)], strict=True)


def _chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the tokens of about ``CHUNK_TOKENS`` tokens' worth of texts into one row."""
    held, size, number = [], 0, TaskContext.get().partitionId() << 32

    def row() -> pa.RecordBatch:
        nonlocal number
        ids, out, lengths, hashes = (list(x) for x in zip(*held, strict=True))
        lengths, hashes = map(np.concatenate, (lengths, hashes))
        out_flags = [x for xs in out for x in xs]
        words, word = np.unique(hashes, return_inverse=True)
        number += 1
        schema = pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                            ("lengths", pa.binary()), ("words", pa.binary()), ("tokens", pa.binary())])
        return pa.RecordBatch.from_pylist([{
            "chunk": number, "doc_ids": [i for x in ids for i in x], "held_out": out_flags,
            "lengths": pack(lengths), "words": pack(words), "tokens": pack(word)}], schema)

    for batch in batches:
        for lo, hi, data, text_offsets in text_slices(batch.column(2)):
            found = find_words(data, text_offsets)
            at = found.offsets[1:]
            lengths = np.diff(found.offsets) + 1
            held.append((batch.column(0).slice(lo, hi - lo).to_pylist(), batch.column(1).slice(lo, hi - lo).to_pylist(),
                         lengths, np.insert(found.hashes, at, END)))
            size += int(lengths.sum())
            if size >= CHUNK_TOKENS:
                yield row()
                held, size = [], 0
    if held:
        yield row()


def _token_pairs(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's words, its tokens' places in them, its distinct pairs and its tokens' places in those."""
    words, word = unpack(row["words"], np.uint64), unpack(row["tokens"])
    return words, word, *np.unique(word * len(words) + np.roll(word, 1), return_inverse=True)


def _messages(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each chunk's distinct pairs by part, with how often the texts to learn from have them."""
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, _, pairs, pair = _token_pairs(row)
                learnt = np.repeat(~np.array(row["held_out"], bool), unpack(row["lengths"]))
                counts = np.bincount(pair, learnt, len(pairs)).astype(np.int64)
                word, before = np.divmod(pairs, len(words))
                out = []
                for p, lo, hi in runs(home_of(words[word], parts)):
                    names, name = np.unique(before[lo:hi], return_inverse=True)
                    own, at = np.unique(word[lo:hi], return_inverse=True)
                    out.append({"chunk": row["chunk"], "part": p} | pack_pairs(words[own], words[names], at * len(names) + name, counts[lo:hi]))
                yield pa.RecordBatch.from_pylist(out, _PAIR_ROWS)

    return sent


_PAIR_ROWS = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), *((c, pa.binary()) for c in ("words", "names", "pairs", "counts"))])


def _merged(table: pa.Table) -> pa.Table:
    """Add up the messages to one part of the vocabulary, training counts only."""
    rows = table.to_pylist()
    found = [unpack_pairs(r) for r in rows]
    words, names = (np.unique(np.concatenate([f[i] for f in found])) for i in (0, 1))
    pairs = np.concatenate([np.searchsorted(words, w)[word] * len(names) + np.searchsorted(names, n)[name] for w, n, word, name in found])
    counts = np.concatenate([unpack(r["counts"]) for r in rows])
    pairs, pair = np.unique(pairs[counts > 0], return_inverse=True)
    counts = np.bincount(pair, counts[counts > 0], len(pairs)).astype(np.int64)
    used, word = np.unique(pairs // len(names), return_inverse=True)
    return pa.Table.from_pylist([{"chunk": None, "part": rows[0]["part"]} | pack_pairs(
        words[used], names, word * len(names) + pairs % len(names), counts)], _PAIR_ROWS)


def _tally(part: Part, parts: int, measures: list, *sums: np.ndarray) -> dict:
    """A part's own measures, and its sums by restaurant for their homes."""
    sums = np.stack(sums).astype(np.int64)
    return {"part": part.seed, "measures": [float(x) for x in measures],
            "sent": [{"home": h, "names": pack_names(part.names[lo:hi]), "sums": pack(sums[:, lo:hi].ravel())}
                     for h, lo, hi in runs(home_of(part.names, parts))]}


_TALLY = pa.schema([("part", pa.int32()), ("measures", pa.list_(pa.float64())),
                    ("sent", pa.list_(pa.struct([("home", pa.int32()), ("names", pa.binary()), ("sums", pa.binary())])))])


def _first_tallies(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One table a dish: customers and dishes of each restaurant.  Measures are tokens,
    pairs, vocabulary, and how many counts are one and two on both levels."""
    def tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = Part.read(row)
                n, root = len(part.names), np.bincount(part.word, minlength=len(part.words))
                measures = [part.count.sum(), len(part.count), len(part.words), *((x == k).sum() for x in (part.count, root) for k in (1, 2))]
                yield pa.RecordBatch.from_pylist([_tally(
                    part, parts, measures, np.bincount(part.context, part.count, n), np.bincount(part.context, minlength=n))], _TALLY)

    return tallied


def _history(totals: pa.Table, roots: list[Root]) -> list[Totals]:
    """Totals of a part's restaurants before each sweep, from their homes' answers."""
    rows = totals.sort_by([("turn", "ascending"), ("home", "ascending")]).to_pylist()
    sums = [np.concatenate([unpack(r["sums"]).reshape(1 + (turn == 0), -1) for r in rows if r["turn"] == turn], 1)
            for turn in range(len(roots))]
    return [Totals(sums[0][0], s[-1], root) for s, root in zip(sums, roots, strict=True)]


def _next_tallies(roots: list[Root], parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Tables after one more sweep."""
    def tally(restaurants: pa.Table, totals: pa.Table) -> pa.Table:
        part = Part.read(restaurants.to_pylist()[0])
        *_, (tables, _, root_tables, _) = part.sweeps(_history(totals, roots))
        return pa.Table.from_pylist([_tally(part, parts, [tables.sum(), root_tables.sum()],
                                            np.bincount(part.context, tables, len(part.names)))], _TALLY)

    return tally


def _added(turn: int) -> Callable[[pa.Table], pa.Table]:
    """Add up what all parts hold of each restaurant and answer every part in its order."""
    def add(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        names = [unpack_names(r["names"]) for r in rows]
        found, place = np.unique(np.concatenate(names), return_inverse=True)
        sums = np.concatenate([unpack(r["sums"]).reshape(-1, len(n)) for r, n in zip(rows, names, strict=True)], 1)
        whole = np.stack([np.bincount(place, s, len(found)) for s in sums]).astype(np.int64)
        replies = [pack(whole[:, at].ravel()) for at in np.split(place, np.cumsum([len(n) for n in names])[:-1])]
        return pa.table({"part": table["part"], "turn": pa.array([turn] * len(rows), pa.int32()), "home": table["home"],
                         "sums": pa.array(replies, pa.binary())})

    return add


def _stored(table: DataFrame, path: str, schema: str) -> DataFrame:
    """Write a table and read it from there; the shuffle files behind it go at once."""
    conf = table.sparkSession.conf
    before = conf.get(_DROP_SHUFFLES)
    conf.set(_DROP_SHUFFLES, "true")
    try:
        table.write.option("compression", "none").parquet(path)
    finally:
        conf.set(_DROP_SHUFFLES, before)
    return table.sparkSession.read.schema(schema).parquet(path)


def _drop(spark: SparkSession, path: str) -> None:
    """Delete a folder of this run that nothing reads any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def learn(restaurants: DataFrame, work: str, parts: int, sweeps: int = SWEEPS) -> tuple[list[Root], DataFrame, int]:
    """The unigram restaurant before each Gibbs sweep and after the last, the other
    restaurants' totals by part, and the number of tokens learnt from.  The discounts
    follow from how many counts are one and two, over the whole corpus."""
    spark = restaurants.sparkSession

    def exchanged(tallies: DataFrame, turn: int, measures: int) -> list[float]:
        written = _stored(tallies, f"{work}/tallies-{turn}", _TALLIES)
        _stored(written.select("part", F.explode("sent").alias("s")).select("part", "s.*").groupBy("home")
                .applyInArrow(_added(turn), _TOTALS), f"{work}/totals/{turn}", _TOTALS)
        row, = written.agg(*[F.sum(F.col("measures")[i]).alias(f"m{i}") for i in range(measures)]).collect()
        _drop(spark, f"{work}/tallies-{turn}")
        return [x or 0.0 for x in row]

    def totals() -> DataFrame:
        return spark.read.schema(_TOTALS).parquet(*[f"{work}/totals/{turn}" for turn in range(len(roots))])

    tokens, pairs, vocabulary, *ones = exchanged(restaurants.mapInArrow(_first_tallies(parts), _TALLIES), 0, 7)
    discounts = tuple(float(np.clip(a / (a + 2 * b), 0.05, 0.95)) if a else 0.5 for a, b in (ones[:2], ones[2:]))
    roots = [Root(pairs, vocabulary, vocabulary, discounts)]
    for turn in range(1, sweeps + 1):
        seated = (restaurants.groupBy("part").cogroup(totals().groupBy("part"))
                  .applyInArrow(_next_tallies(list(roots), parts), _TALLIES))
        roots.append(Root(*exchanged(seated, turn, 2), vocabulary, discounts))
    return roots, totals(), int(tokens)


def find(keys: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Places of what is asked in sorted keys, -1 where it is missing."""
    if not len(keys):
        return np.full(len(asked), -1)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, at, -1)


def answers(part: Part, words: np.ndarray, word: np.ndarray, before: np.ndarray, states: list) -> tuple[np.ndarray, np.ndarray]:
    """Averaged log10 probability of each pair asked for, and each word's training count.

    ``word`` is a place in ``words``; ``before`` is one in the part's names.
    """
    value = lambda x, at: np.append(x, 0)[at]
    at, n = find(part.words, words), len(part.names)
    pair = find(part.word * n + part.context, np.where(at[word] < 0, -1, at[word] * n + before))
    total = np.zeros(len(word))
    for tables, root, root_tables, t in states:
        parent = root_probability(value(root, at), value(root_tables, at), t.root)[word]
        total += probability(value(part.count, pair), value(tables, pair), before, parent, t)
    return np.log10(total / len(states)), value(np.bincount(part.word, part.count, len(part.words)), at).astype(np.int64)


def _answered(roots: list[Root]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Answer the chunks' messages to a part; its row comes with them, without a chunk."""
    def answer(asked: pa.Table, totals: pa.Table) -> pa.Table:
        asked = asked.to_pylist()
        part = Part.read(next(r for r in asked if r["chunk"] is None))
        history = _history(totals, roots)
        states = [(tables, root, root_tables, after) for (tables, root, root_tables, _), after in
                  zip(part.sweeps(history[:-1]), history[1:], strict=True)]
        rows = {"chunk": [], "part": [], "scores": [], "known": []}
        for r in asked:
            if r["chunk"] is None:
                continue
            words, names, word, before = unpack_pairs(r)
            scores, counts = answers(part, words, word, np.searchsorted(part.names, names)[before], states[-AVERAGED:])
            for name, value in (("chunk", r["chunk"]), ("part", r["part"]), ("scores", pack(scores.astype(np.float32).view(np.uint32))), ("known", pack(counts))):
                rows[name].append(value)
        return pa.table(rows, pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("scores", pa.binary()), ("known", pa.binary())]))

    return answer


def _scored(total: int, vocabulary: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        replies = replies.sort_by("part").to_pylist()
        scores = np.concatenate([unpack(r["scores"], np.uint32).view(np.float32) for r in replies]).astype(float)
        counts = np.concatenate([unpack(r["known"]) for r in replies])
        _, word, _, pair = _token_pairs(row)
        count, lengths = counts[word], unpack(row["lengths"])
        starts = np.cumsum(lengths) - lengths
        add = lambda x: pa.array(np.add.reduceat(x, starts))
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()),
                         "n_tokens": pa.array(lengths), "n_known": add((count > 0).astype(np.int64)),
                         "train_tokens": pa.array(np.full(len(lengths), total, np.int64)),
                         "base_score": add(np.log10((count + 1) / (total + vocabulary + 1))), "score": add(scores[pair])})

    return score


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text, learning from those not ``held_out``.

    Returns one row per input row: ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score``.  Tokens are the words, A-Z as a-z, and
    one end per text, so a null or empty text has one token.  ``base_score`` is
    that of single words with one added to every count.  Rows without an id and
    repeated rows are scored and learnt from like any other.  Perplexity is
    ``10 ** (-score / n_tokens)``.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "language-model")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.col(text_col).alias("text"))
    chunks = _stored(texts.mapInArrow(_chunk, _CHUNKS), f"{work}/chunks", _CHUNKS)
    parts = max(1, -(-chunks.count() // CHUNKS_PER_PART))
    messages = chunks.mapInArrow(_messages(parts), _PAIRS)
    restaurants = _stored(messages.groupBy("part").applyInArrow(_merged, _PAIRS), f"{work}/restaurants", _PAIRS)
    roots, totals, total = learn(restaurants, work, parts)
    replies = _stored(messages.withColumn("counts", F.lit(None).cast("binary")).unionByName(restaurants).groupBy("part")
                      .cogroup(totals.groupBy("part")).applyInArrow(_answered(roots), _REPLIES), f"{work}/replies", _REPLIES)
    return chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(
        _scored(total, int(roots[0].vocabulary)), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                    "base_score double, score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents, a seventh of them held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
