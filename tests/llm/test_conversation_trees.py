"""Conversation trees: exact round trip, shared turns once, attention as in the plain conversation."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from fieldops.llm.conversation_trees import conversation_trees, escape, format_and_read_back, unescape

# Made up for the test: turns shared by several conversations, and texts that imitate the template.
OPENING = [("system", "Be brief."), ("user", "Hello <|end|> there")]
CONVERSATIONS = {
    1: [*OPENING, ("assistant", "Hi!"), ("user", "And <|turn|>assistant<|text|>?"), ("assistant", r"No <\|end|> <\\| here")],
    2: [*OPENING, ("assistant", "Hi!")],
    3: [*OPENING, ("assistant", "Good day."), ("user", "")],
    4: [*OPENING, ("assistant", "Hi!"), ("user", "Bye")],
    5: [("user", "<"), ("assistant", "|")],
    6: [*OPENING, ("assistant", "Hi!")],
    7: [("user", "日本語 \n\n <|endoftext|> \\"), ("assistant", ""), ("assistant", "x" * 50_000)],
    8: [("", "")],
}
SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark):
    rows = [(c, i, role or None, text or None) for c, turns in CONVERSATIONS.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows[::-1] + [(None, 0, "user", "lost")], SCHEMA).selectExpr(
        "*", "1 AS tree_id", "2 AS place", "'x' AS digest", "3 AS path")


@pytest.mark.parametrize("sequence_chars", [200_000, 1])
def test_round_trip(spark, tokenizer, monkeypatch, sequence_chars):
    monkeypatch.setattr("fieldops.llm.conversation_trees.SEQUENCE_CHARS", sequence_chars)
    got = {r.conv_id: tuple(r)[1:5] for r in format_and_read_back(table(spark), tokenizer).collect()}
    want = {}
    for conv, turns in CONVERSATIONS.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        want[conv] = (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert got == want
    assert format_and_read_back(table(spark).limit(0), tokenizer).count() == 0


def test_shared_turns_come_once_and_see_only_their_own_past(spark, tokenizer):
    from tokenizers import Tokenizer

    decode = Tokenizer.from_file(tokenizer).decode
    trees, members = conversation_trees(table(spark), tokenizer)
    turns, plain = Counter(), set()
    for tree in trees.collect():
        assert [n.start for n in tree.nodes] == [0, *[n.end for n in tree.nodes[:-1]]]
        for node in tree.nodes:
            seen = np.concatenate([np.arange(a.start, a.end) for a in node.attends] or [np.zeros(0, int)])
            assert node.position == len(seen) and (seen < node.start).all()
            whole = decode([tree.token_ids[i] for i in [*seen, *range(node.start, node.end)]], skip_special_tokens=False)
            turns[whole] += 1
            if node.conv_id is not None:
                plain.add(whole)
    want = ["".join(f"<|turn|>{escape(r)}<|text|>{escape(t)}<|end|>" for r, t in c) for c in CONVERSATIONS.values()]
    assert plain == set(want)
    openings = {tuple(c[:i + 1]) for c in CONVERSATIONS.values() for i in range(len(c))}
    assert len(turns) == len(openings) and set(turns.values()) == {1}
    assert {r.conv_id: r.same_as for r in members.collect()} == {c: 2 if c == 6 else c for c in CONVERSATIONS}


def test_escaping_is_reversible():
    for text in ("", "<", "|", "<|", r"<\|", r"<\\|end|>", "<<|>|", "\\", r"a\<|b"):
        assert "<|" not in escape(text) and unescape(escape(text)) == text
