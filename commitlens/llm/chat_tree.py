"""Chat formatting as prefix trees: conversations with the same first turns share their text.

Conversations are sorted by their turns, so those that start alike are neighbours, and packed into trees
of bounded length. In a pack every shared turn is written once, depth first. Each turn keeps the position
its text has in its own conversation and the intervals of the pack that its text may attend to (its
ancestors and itself), so a model sees each conversation as if it stood alone. A pack is complete in itself:
where a tree is split, the turns above the split are written again at the head of the next pack.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PACK_CHARS = 1 << 18

PACK_SCHEMA = (
    "text string, turns array<struct<start:long,end:long,position:long,parent:int,learn:boolean,"
    "attends:array<struct<start:long,end:long>>>>, leaves array<struct<conv_key:string,last_turn:int>>"
)

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    r"""Text that holds no control string: `<|` becomes `<\|`, and `<\|` gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(role: str, text: str) -> str:
    """One marked turn. Line breaks and backslashes of a role are escaped, as a role ends at its line."""
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return f"{START}{name}\n{escape(text)}{END}\n"


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a turn written by `format_turn`."""
    name, text = _TURN.fullmatch(formatted).groups()
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
    return role, unescape(text)


def _conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its turns in order and a key that equal conversations share."""
    text = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = F.array_sort(F.collect_list(text))
    content = F.transform("rows", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return (
        turns.groupBy("conv_id")
        .agg(ordered.alias("rows"))
        .select("conv_id", content.alias("turns"))
        .withColumn("conv_key", F.sha2(F.to_json("turns"), 256))
    )


def _path(turns: DataFrame) -> DataFrame:
    """Sort key: one digest per turn, so conversations that start alike stand together."""
    digests = F.transform("turns", lambda t: F.substring(F.sha2(F.to_json(t), 256), 1, 16))
    return turns.withColumn("path", F.array_join(digests, ""))


def pack_conversations(distinct: DataFrame, pack_chars: int = PACK_CHARS) -> DataFrame:
    """Prefix-tree packs of distinct conversations (`conv_key`, `turns`) of about `pack_chars` characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        texts, nodes, leaves, size, above = [], [], [], 0, []

        def pack() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"text": "".join(texts), "turns": nodes, "leaves": leaves}], schema)

        schema = _PACK
        for batch in batches:
            for row in batch.to_pylist():
                if size >= pack_chars:
                    yield pack()
                    texts, nodes, leaves, size, above = [], [], [], 0, []
                turns = [(t["role"], t["text"]) for t in row["turns"]]
                shared = 0
                while shared < min(len(above), len(turns)) and above[shared][0] == turns[shared]:
                    shared += 1
                above = above[:shared]
                for role, text in turns[shared:]:
                    written = format_turn(role, text)
                    parent = above[-1][1] if above else -1
                    upper = nodes[parent] if above else {"attends": [], "position": 0, "start": 0, "end": 0}
                    spans = [dict(a) for a in upper["attends"]]
                    if spans and spans[-1]["end"] == size:
                        spans[-1]["end"] = size + len(written)
                    else:
                        spans.append({"start": size, "end": size + len(written)})
                    position = upper["position"] + upper["end"] - upper["start"]
                    above.append(((role, text), len(nodes)))
                    nodes.append(
                        {"start": size, "end": size + len(written), "position": position, "parent": parent,
                         "learn": role == "assistant", "attends": spans}
                    )
                    texts.append(written)
                    size += len(written)
                leaves.append({"conv_key": row["conv_key"], "last_turn": above[-1][1] if above else -1})
        if leaves:
            yield pack()

    return (
        _path(distinct)
        .repartitionByRange("path")
        .sortWithinPartitions("path")
        .select("conv_key", "turns")
        .mapInArrow(run, PACK_SCHEMA)
    )


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_PACK = pa.schema(
    [
        ("text", pa.string()),
        ("turns", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("position", pa.int64()),
                                      ("parent", pa.int32()), ("learn", pa.bool_()), ("attends", pa.list_(_SPAN))]))),
        ("leaves", pa.list_(pa.struct([("conv_key", pa.string()), ("last_turn", pa.int32())]))),
    ]
)


def read_packs(packs: DataFrame) -> DataFrame:
    """Take conversations out of their packs again and describe them.

    Per distinct conversation: its turns, the digest of role, line break, text and line break of each,
    the number and digest of the characters under the loss mask (the assistant's texts, unescaped) and
    the length of its formatted text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([_describe(pack, leaf) for leaf in pack["leaves"]], _DIGESTS)

    schema = "conv_key string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return packs.mapInArrow(run, schema)


_DIGESTS = pa.schema(
    [("conv_key", pa.string()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def _describe(pack: dict, leaf: dict) -> dict:
    nodes = pack["turns"]
    last = nodes[leaf["last_turn"]] if leaf["last_turn"] >= 0 else {"attends": []}
    seen = "".join(pack["text"][a["start"] : a["end"]] for a in last["attends"])
    turns = [parse_turn(m[0]) for m in _TURN.finditer(seen)]
    learned, at = [], leaf["last_turn"]
    while at >= 0:
        if nodes[at]["learn"]:
            learned.append(parse_turn(pack["text"][nodes[at]["start"] : nodes[at]["end"]])[1])
        at = nodes[at]["parent"]
    loss = "".join(reversed(learned))
    return {
        "conv_key": leaf["conv_key"],
        "n_turns": len(turns),
        "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
        "loss_chars": len(loss),
        "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
        "formatted_chars": len(seen),
    }


def format_conversations(spark: SparkSession, turns: DataFrame, path: str) -> DataFrame:
    """Write all conversations of `turns` as packs to the new folder `path` and describe them from there.

    `turns` has `conv_id`, `turn`, `role` and `text`. A null role or text is empty, turns are ordered by
    `turn` (nulls first, ties by role and text), repeated rows stay. Equal conversations are packed once. Rows without
    `conv_id` are one conversation, which is described under a null id.
    """
    keyed = _conversations(turns)
    first = keyed.groupBy("conv_key").agg(F.first("turns").alias("turns"))
    pack_conversations(first).write.parquet(path)
    digests = read_packs(spark.read.schema(PACK_SCHEMA).parquet(path))
    return keyed.select("conv_id", "conv_key").join(digests, "conv_key").drop("conv_key")
