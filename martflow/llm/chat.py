"""Chat training sequences as prefix trees.

Conversations that begin with the same turns are merged into a tree, whose
turns are written depth-first, the shared ones once. Every turn carries the
position of its first token in its conversation and the token intervals of its
ancestors, which are all that its tokens may attend to besides the turn itself.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.tokens import Encoder, byte_ranks

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
TREE_TOKENS = 8192
_TURN = re.compile(r"<\|im_start\|>(.*)\n((?s:.*?))<\|im_end\|>\n")
_NODES = "start int, length int, position int, loss_start int, loss_length int, attends array<struct<start int, end int>>"


def escaped(text: str) -> str:
    """The text without any control string; ``plain`` undoes it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def plain(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


def escaped_role(role: str) -> str:
    return escaped(role).replace("\n", "\\n")


def plain_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


class Tree:
    """One training sequence under construction."""

    def __init__(self) -> None:
        self.ids: list[bytes] = []
        self.tokens = 0
        self.nodes: list[dict] = []
        self.chats: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns the last conversation has in common with these."""
        pairs = zip(self.path, turns, strict=False)
        return next((n for n, (old, new) in enumerate(pairs) if old[0] != new), min(len(self.path), len(turns)))

    def has_room(self, turns: list[tuple[str, str]], tree_tokens: int) -> bool:
        """Whether these turns share a beginning, and less than ``tree_tokens`` tokens stand outside of it."""
        shared = [self.nodes[node]["length"] for _, node in self.path[: self.shared(turns)]]
        return bool(shared) and self.tokens - sum(shared) < tree_tokens

    def add(self, encoder: Encoder, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = self.shared(turns)
        del self.path[shared:]
        for role, text in turns[shared:]:
            above = self.nodes[self.path[-1][1]] if self.path else None
            attends = [dict(i) for i in above["attends"]] if above else []
            if above:
                own = {"start": above["start"], "end": above["start"] + above["length"]}
                if attends and attends[-1]["end"] == own["start"]:
                    attends[-1]["end"] = own["end"]
                else:
                    attends.append(own)
            parts = [encoder.ids(p) for p in (f"{OPEN}{escaped_role(role)}\n", escaped(text), CLOSE)]
            head, body, tail = (len(p) // 4 for p in parts)
            self.nodes.append(
                {
                    "start": self.tokens, "length": head + body + tail,
                    "position": above["position"] + above["length"] if above else 0,
                    "loss_start": self.tokens + head, "loss_length": body if role == "assistant" else 0,
                    "attends": attends,
                }
            )
            self.ids += parts
            self.tokens += head + body + tail
            self.path.append(((role, text), len(self.nodes) - 1))
        self.chats.append({"conv_id": conv_id, "nodes": [node for _, node in self.path]})


def format_chats(df: DataFrame, tokenizer: str, tree_tokens: int = TREE_TOKENS) -> DataFrame:
    """Training sequences of all conversations of ``df`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, then role and text; NULL role and text are
    empty; a repeated row is a turn of its own. A sequence is closed once
    ``tree_tokens`` tokens stand in it besides the turns that the next
    conversation shares. So however long a shared turn is, it is written at most
    once for every ``tree_tokens`` tokens that follow it, and once more for each
    partition; a conversation is never cut. Returns ``ids`` (packed 32-bit), ``nodes``,
    one per turn written, and ``chats``: each ``conv_id`` with its nodes.
    """
    with open(tokenizer, encoding="utf-8") as file:
        ranks = df.sparkSession.sparkContext.broadcast(byte_ranks(file.read()))
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = (
        df.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    )
    # Sorted by their turns' hashes, conversations come in depth-first order.
    ordered = chats.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tree = Encoder(ranks.value), Tree()
        kinds = [pa.binary(), pa.list_(NODE), pa.list_(CHAT)]
        row = lambda t: pa.RecordBatch.from_arrays(
            [pa.array([v], k) for v, k in zip((b"".join(t.ids), t.nodes, t.chats), kinds, strict=True)],
            ["ids", "nodes", "chats"],
        )
        for batch in batches:
            for conv_id, turns in zip(batch.column(0), batch.column(1), strict=True):
                turns = [(t["role"], t["text"]) for t in turns.as_py()]
                if tree.chats and not tree.has_room(turns, tree_tokens):
                    yield row(tree)
                    tree = Tree()
                tree.add(encoder, conv_id.as_py(), turns)
        if tree.chats:
            yield row(tree)

    schema = f"ids binary, nodes array<struct<{_NODES}>>, chats array<struct<conv_id long, nodes array<int>>>"
    return ordered.select("conv_id", "turns").mapInArrow(build, schema)


_INTERVAL = pa.struct([("start", pa.int32()), ("end", pa.int32())])
NODE = pa.struct(
    [(n, pa.int32()) for n in ("start", "length", "position", "loss_start", "loss_length")]
    + [("attends", pa.list_(_INTERVAL))]
)
CHAT = pa.struct([("conv_id", pa.int64()), ("nodes", pa.list_(pa.int32()))])


def read_chats(trees: DataFrame, tokenizer: str) -> DataFrame:
    """Every conversation as its last turn's attention shows it, with digests.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` over role and text, each
    followed by a line feed, ``loss_chars`` and ``loss_sha256`` of the text
    under the loss mask, and ``formatted_chars``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        ranks = trees.sparkSession.sparkContext.broadcast(byte_ranks(file.read()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = {i: token for token, i in ranks.value.items()}
        for batch in batches:
            for tree in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                ids, rows = np.frombuffer(tree["ids"], "<u4"), []
                text_of = lambda a, b, ids=ids: b"".join(map(words.get, ids[a:b].tolist()))
                for chat in tree["chats"]:
                    nodes = [tree["nodes"][n] for n in chat["nodes"]]
                    last = nodes[-1]
                    seen = [*last["attends"], {"start": last["start"], "end": last["start"] + last["length"]}]
                    full = b"".join(text_of(i["start"], i["end"]) for i in seen).decode()
                    turns = [(plain_role(role), plain(text)) for role, text in _TURN.findall(full)]
                    spoken = (text_of(n["loss_start"], n["loss_start"] + n["loss_length"]).decode() for n in nodes)
                    loss = "".join(map(plain, spoken))
                    said = "".join(f"{role}\n{text}\n" for role, text in turns)
                    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
                    rows.append((chat["conv_id"], len(turns), digest(said), len(loss), digest(loss), len(full)))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
                )

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return trees.mapInArrow(read, schema)
