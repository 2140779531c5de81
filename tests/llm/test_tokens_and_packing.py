"""Token counts and packed ids against the tokenizer library's own output."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fieldops.llm import packing, tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, "It's THE end. <|endoftext|> x<|startoftext|>y", "é é ́a b c\x1cd\x85e", "a" * 50_000,
       "one two\tthree\n\nfour" * 3000, "12,345.67!!?? don't 'tis", "\U0001f600\U0001f600 ok", "<|ENDOFTEXT|>", "…, —. x.'s"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_counts_match_library_and_are_cached(spark, scratch, library, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet").select("doc_id", "text").unionByName(
        spark.createDataFrame([(10**9 + i, t) for i, t in enumerate(ODD)] + [(None, "no id")], "doc_id long, text string"))
    want = {r.doc_id: len(library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()}
    got = tokens.count_tokens(docs, PATH, f"{scratch}/cache").collect()
    assert {r.doc_id: r.n_tokens for r in got} == want and len(got) == len(want)
    assert all(r.over_limit == (r.n_tokens > 2048) for r in got)
    before = tokens.read_increments(spark, f"{scratch}/cache", tokens.CACHE_SCHEMA).count()
    again = tokens.count_tokens(docs.unionByName(docs), PATH, f"{scratch}/cache").collect()
    assert {r.doc_id: r.n_tokens for r in again} == want and len(again) == 2 * len(want)
    assert tokens.read_increments(spark, f"{scratch}/cache", tokens.CACHE_SCHEMA).count() == before


def test_other_tokenizer_kinds(spark, scratch):
    df = spark.createDataFrame([(1, "two  words"), (2, None)], "doc_id long, text string")
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        rows = tokens.count_tokens(df, os.path.join(os.environ["TOKENIZER_DIR"], name), f"{scratch}/cache").collect()
        assert {r.doc_id: r.n_tokens > 0 for r in rows} == {1: True, 2: False}


def test_packing_is_whole_and_tight(spark, library, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet").select("doc_id", "text").unionByName(
        spark.createDataFrame([(10**9 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string"))
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack_sequences(docs, PATH).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    total = 0
    for r in docs.collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        total += len(ids)
        cuts = range(0, len(ids), 4096)
        assert sorted(pieces[r.doc_id]) == [
            (n, at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes())) for n, at in enumerate(cuts)]
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(sequences) <= -(-total // 4096) + 1


def test_local_search_tries_all_pairs_of_a_bin():
    lengths = np.array([2] * 24 + [7, 7] + [13, 986] * 70)
    bins = np.r_[np.zeros(26, np.int64), np.repeat(np.arange(1, 71), 2)]
    fill = np.bincount(packing.local_search(lengths, bins, 1000), lengths)
    assert fill.max() == 1000 and fill.sum() == lengths.sum()


def test_local_search_empties_bins():
    lengths = np.random.default_rng(3).integers(1200, 2500, 3000)
    first = packing.best_fit(lengths, 4096)
    better = packing.local_search(lengths, first, 4096)
    assert np.bincount(better, lengths).max() <= 4096
    assert len(np.unique(better)) < len(np.unique(first))


def test_packing_over_several_groups(spark, monkeypatch):
    monkeypatch.setattr("fieldops.llm.packing.GROUP_PIECES", 40)
    texts = [" ".join(["word"] * n) for n in np.random.default_rng(8).integers(0, 60, 150).tolist()]
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:30] + [(None, "no id"), (None, None)], "doc_id long, text string").selectExpr(
        "*", "1 AS piece", "2 AS loose")
    got = packing.pack_sequences(docs, PATH, capacity=64).collect()
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert [offset for offset, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 64
    total = sum(len(t.split()) + 1 for t in texts + texts[:30]) + 4
    assert len(got) == 182 and sum(r.length for r in got) == total and len(sequences) <= 1.05 * total / 64 + 1


def test_empty_table(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_sequences(none, PATH).count() == 0
    assert tokens.count_tokens(none, PATH, f"{scratch}/cache").count() == 0
