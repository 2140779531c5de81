"""Conversations as training sequences that hold shared opening turns once.

Conversations with the same first turns form a prefix tree.  Sorted by their
turns' digests they come depth-first: each one only adds the turns after those
it shares with the one before.  A turn's tokens carry on the positions of the
turns that lead to it, and attend to those alone, wherever they stand in the
sequence.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.session import new_work_dir

# The template.  Inside roles and texts a backslash goes between "<" and "|".
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_TURN_PATTERN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*)" + re.escape(END), re.DOTALL)

LEARNT_ROLE = "assistant"

# A sequence takes no further conversation once it holds this much text.
SEQUENCE_CHARS = 200_000

_DIGEST_BYTES = 16

_NODE = ("struct<start:int,end:int,position:int,learn_start:int,learn_end:int,"
         "attends:array<struct<start:int,end:int>>,conv_id:long>")
TREES_SCHEMA = f"tree_id long, token_ids array<int>, nodes array<{_NODE}>"
_NODES = pa.list_(pa.struct([
    *[(name, pa.int32()) for name in ("start", "end", "position", "learn_start", "learn_end")],
    ("attends", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("conv_id", pa.int64())]))

READ_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def escape(text: str) -> str:
    """``text`` without any control string of the template."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


_TOKENIZERS = {}


def _tokenizer(content: str):
    """The tokenizer of a file's content, made once per Python worker.  Its special
    tokens' strings are ordinary text."""
    key = hashlib.sha256(content.encode()).hexdigest()
    if key not in _TOKENIZERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _TOKENIZERS[key] = tokenizer
    return _TOKENIZERS[key]


def _layout(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal sorted conversations out to trees: which one, the place there, and
    how many turns are there already."""
    names = ["conv_id", "tree_id", "place", "shared", "n_turns"]
    before, tree, place, chars = b"", None, 0, 0
    for batch in batches:
        out = []
        for conv, path, lengths in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            shared, n = 0, len(path) // _DIGEST_BYTES
            if chars < SEQUENCE_CHARS:
                while shared < n and path.startswith(before[shared * _DIGEST_BYTES:(shared + 1) * _DIGEST_BYTES] or b"-", shared * _DIGEST_BYTES):
                    shared += 1
            if not shared:
                tree, place, chars = conv, -1, 0
            before, place, chars = path, place + 1, chars + sum(lengths[shared:])
            out.append((conv, tree, place, shared, n))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names)


def _sequences(batches: Iterator[pa.RecordBatch], content: str) -> Iterator[pa.RecordBatch]:
    """Lay the turns of each tree, which come in order, out as one sequence."""
    tokenizer = _tokenizer(content)

    def encoded(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([tree], pa.int64()), pa.array([np.array(ids, np.int32)], pa.list_(pa.int32())), pa.array([nodes], _NODES)],
            ["tree_id", "token_ids", "nodes"])

    heads: dict[str, list[int]] = {}
    [tail] = encoded([END])
    tree, ids, nodes, above = None, [], [], []
    for batch in batches:
        turns = batch.to_pydict()
        for role in set(turns["role"]).difference(heads):
            [heads[role]] = encoded([TURN + escape(role) + TEXT])
        texts = encoded([escape(t) for t in turns["text"]])
        for i, text in enumerate(texts):
            if turns["tree_id"][i] != tree:
                if nodes:
                    yield finished()
                tree, ids, nodes, above = turns["tree_id"][i], [], [], []
            at, role = turns["turn_number"][i], turns["role"][i]
            # What leads to this turn: (start, end) of each turn before it.
            del above[at - 1:]
            attends: list[dict] = []
            for start, end in above:
                if attends and attends[-1]["end"] == start:
                    attends[-1]["end"] = end
                else:
                    attends.append({"start": start, "end": end})
            start, learn = len(ids), len(ids) + len(heads[role])
            ids += heads[role] + text + tail
            above.append((start, len(ids)))
            nodes.append({"start": start, "end": len(ids), "position": sum(a["end"] - a["start"] for a in attends),
                          "learn_start": learn, "learn_end": learn + len(text) * (role == LEARNT_ROLE),
                          "attends": attends, "conv_id": turns["conv_id"][i] if at == turns["n_turns"][i] else None})
    if nodes:
        yield finished()


def conversation_trees(conversations: DataFrame, tokenizer_path: str) -> tuple[DataFrame, DataFrame]:
    """(trees, members): token sequences of prefix trees, and where each conversation is.

    A conversation is the rows (``conv_id, turn, role, text``) of one id by turn;
    rows of equal turn go by content, a null turn first.  Null roles and texts
    are empty, repeated rows are turns of their own, and rows without a
    conversation id belong to none and are left out.  Other columns are not
    looked at.

    A row of ``trees`` has ``tree_id, token_ids`` and ``nodes``, one for each
    turn in the order of its tokens ``start`` to ``end``.  Their position ids
    run on from ``position``.  They attend to the tokens in the intervals
    ``attends`` and to earlier ones of their own.  ``learn_start`` to
    ``learn_end`` is under the loss mask: the text of an assistant's turn.
    ``conv_id`` names the conversation that ends there.  ``members`` has
    ``conv_id`` and ``same_as``, the conversation of equal turns that ``trees``
    names.

    A tree with more text than a sequence takes is cut between conversations;
    the next sequence starts with the turns that lead to its own.
    """
    spark = conversations.sparkSession
    work = new_work_dir(spark, "conversation-trees")
    with open(tokenizer_path, encoding="utf-8") as f:
        content = spark.sparkContext.broadcast(f.read())
    turns = (conversations.where("conv_id is not null")
             .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("digest", F.substring(F.sha2(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"), 256),
                                               1, 2 * _DIGEST_BYTES)))
    in_order = F.array_sort(F.collect_list(F.struct("turn", "digest", F.length("text").alias("chars"))))
    (turns.groupBy("conv_id").agg(in_order.alias("t"))
     .select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.chars").alias("chars"))
     .withColumn("whole", F.sha2("path", 256)).write.parquet(f"{work}/paths"))
    paths = spark.read.parquet(f"{work}/paths")
    (paths.groupBy("whole").agg(F.min("conv_id").alias("same_as")).write.parquet(f"{work}/distinct"))
    distinct = spark.read.parquet(f"{work}/distinct")
    members = paths.select("conv_id", "whole").join(distinct, "whole").select("conv_id", "same_as")
    (paths.join(distinct, F.col("conv_id") == F.col("same_as"), "left_semi").select("conv_id", "path", "chars")
     .repartitionByRange("path").sortWithinPartitions("path")
     .mapInArrow(_layout, "conv_id long, tree_id long, place long, shared long, n_turns long").write.parquet(f"{work}/layout"))
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "digest")
    (turns.join(spark.read.parquet(f"{work}/layout"), "conv_id").withColumn("turn_number", F.row_number().over(by_turn))
     .where("turn_number > shared")
     .select("tree_id", "place", "turn_number", "n_turns", "conv_id", "role", "text")
     .repartition("tree_id").sortWithinPartitions("tree_id", "place", "turn_number")
     .mapInArrow(lambda batches: _sequences(batches, content.value), TREES_SCHEMA).write.parquet(f"{work}/trees"))
    return spark.read.parquet(f"{work}/trees"), members


def read_conversations(trees: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the conversations that ``trees`` names and sum up what they say.

    Returns ``conv_id, n_turns, turns_sha256`` (role and text of every turn, each
    followed by a line feed), ``loss_chars, loss_sha256`` (text under the loss
    mask) and ``formatted_chars``.  Turns are found over the attention
    intervals alone.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        content = trees.sparkSession.sparkContext.broadcast(f.read())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(content.value)
        names = [field.split()[0] for field in READ_SCHEMA.split(", ")]
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                ids, nodes = batch.column("token_ids")[row].values.to_numpy().tolist(), batch.column("nodes")[row].as_py()
                whole = tokenizer.decode_batch([ids[n["start"]:n["end"]] for n in nodes], skip_special_tokens=False)
                learnt = tokenizer.decode_batch([ids[n["learn_start"]:n["learn_end"]] for n in nodes], skip_special_tokens=False)
                ends = {0: (0, hashlib.sha256(), 0, hashlib.sha256(), 0)}
                for node, turn, loss in zip(nodes, whole, learnt, strict=True):
                    n_turns, said, loss_chars, under_loss, chars = ends[node["attends"][-1]["end"] if node["attends"] else 0]
                    role, text = map(unescape, _TURN_PATTERN.fullmatch(turn).groups())
                    said, under_loss, loss = said.copy(), under_loss.copy(), unescape(loss)
                    said.update(f"{role}\n{text}\n".encode())
                    under_loss.update(loss.encode())
                    ends[node["end"]] = n_turns + 1, said, loss_chars + len(loss), under_loss, chars + len(turn)
                    if node["conv_id"] is not None:
                        out.append((node["conv_id"], n_turns + 1, said.hexdigest(), loss_chars + len(loss), under_loss.hexdigest(),
                                    chars + len(turn)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names)

    return trees.mapInArrow(read, READ_SCHEMA)


def format_and_read_back(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """Format all conversations and return for each what ``read_conversations``
    finds in the sequences."""
    trees, members = conversation_trees(conversations, tokenizer_path)
    read = read_conversations(trees, tokenizer_path).withColumnRenamed("conv_id", "same_as")
    return members.join(read, "same_as").select("conv_id", *[f.split()[0] for f in READ_SCHEMA.split(", ")[1:]])
