"""The prefix tree of all conversations: which first turns they share, and what sharing them saves.

A turn's id is a digest of fixed width, so the ids of a conversation's turns, one after another, are a key whose
byte order is the order of the tree. Keys are sorted and cut into ranges, and every range goes into an adaptive
radix tree: its nodes hold their children in a layout that grows with their number, and a run of bytes without a
branch is one node. Only depths at the end of a whole turn id are nodes of the prefix tree.

A node that holds the first or last key of a range may go on in the next one. There are few of these; their figures
are put together afterwards. So no task holds more than one range, however many conversations start alike.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens import session

TURN_BYTES = 16

#: Keys of one radix tree, and their bytes, beyond which the next tree starts.
TREE_KEYS = 20_000
TREE_BYTES = 32 << 20

NO_IDS = hashlib.sha256().hexdigest()


class Children:
    """Children of a radix node by their byte: a sorted list, beyond 16 an index into a list, beyond 48 a direct table."""

    __slots__ = ("keys", "nodes")

    def __init__(self) -> None:
        self.keys: bytearray | None = bytearray()
        self.nodes: list = []

    def get(self, byte: int):
        if self.keys is None:
            return self.nodes[byte]
        if len(self.keys) == 256:
            at = self.keys[byte]
            return self.nodes[at - 1] if at else None
        at = bisect_left(self.keys, byte)
        return self.nodes[at] if at < len(self.keys) and self.keys[at] == byte else None

    def put(self, byte: int, node) -> None:
        """Add a child or replace the one that has this byte."""
        if self.keys is None:
            self.nodes[byte] = node
        elif len(self.keys) == 256:
            if self.keys[byte]:
                self.nodes[self.keys[byte] - 1] = node
            elif len(self.nodes) < 48:
                self.nodes.append(node)
                self.keys[byte] = len(self.nodes)
            else:
                self.nodes = [self.nodes[at - 1] if at else None for at in self.keys]
                self.nodes[byte], self.keys = node, None
        else:
            at = bisect_left(self.keys, byte)
            if at < len(self.keys) and self.keys[at] == byte:
                self.nodes[at] = node
            elif len(self.keys) < 16:
                self.keys.insert(at, byte)
                self.nodes.insert(at, node)
            else:
                index = bytearray(256)
                for number, known in enumerate(self.keys, 1):
                    index[known] = number
                self.keys = index
                self.put(byte, node)

    def in_order(self) -> list:
        if self.keys is None:
            return [n for n in self.nodes if n is not None]
        if len(self.keys) == 256:
            return [self.nodes[at - 1] for at in self.keys if at]
        return self.nodes


class RadixNode:
    """`prefix` are the bytes below the parent's branch byte, `row` the key that ends here, if any."""

    __slots__ = ("prefix", "row", "children")

    def __init__(self, prefix: bytes, row: int | None) -> None:
        self.prefix, self.row, self.children = prefix, row, Children()


def _agreeing(a: bytes, b: bytes) -> int:
    """How many bytes `a` and `b` have in common at their start."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def insert(root: RadixNode, key: bytes, row: int) -> None:
    node, at = root, 0
    while True:
        if not key.startswith(node.prefix, at):
            same = _agreeing(node.prefix, key[at : at + len(node.prefix)])
            below = RadixNode(node.prefix[same + 1 :], node.row)
            below.children = node.children
            branch, node.prefix, node.row, node.children = node.prefix[same], node.prefix[:same], None, Children()
            node.children.put(branch, below)
        at += len(node.prefix)
        if at == len(key):
            node.row = row
            return
        child = node.children.get(key[at])
        if child is None:
            node.children.put(key[at], RadixNode(key[at + 1 :], row))
            return
        node, at = child, at + 1


def _prefix_keys(key: bytes) -> list[bytes]:
    """A name for each prefix of whole turns, from none to all."""
    names = [b""]
    for at in range(0, len(key), TURN_BYTES):
        names.append(hashlib.blake2b(names[-1] + key[at : at + TURN_BYTES], digest_size=TURN_BYTES).digest())
    return names


_NODES = pa.schema(
    [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
     ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("name", pa.binary()), ("parent", pa.binary()), ("bytes", pa.int64())]
)
_NODES_DDL = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, name binary, parent binary, bytes long"
)


class _Below:
    """What lies below a place in the tree: member figures, and nodes whose parent is still to come."""

    __slots__ = ("first", "last", "conv", "count", "leaves", "saved", "tops", "closed")

    def __init__(self) -> None:
        self.first, self.last, self.conv, self.count = math.inf, -1, math.inf, 0
        self.leaves = self.saved = self.closed = 0
        self.tops: list[dict] = []

    def add(self, other: _Below) -> None:
        self.first, self.last = min(self.first, other.first), max(self.last, other.last)
        self.conv, self.count = min(self.conv, other.conv), self.count + other.count
        self.leaves, self.saved, self.closed = self.leaves + other.leaves, self.saved + other.saved, self.closed + other.closed
        self.tops = self.tops + other.tops if len(self.tops) < len(other.tops) else (self.tops.extend(other.tops) or self.tops)


def tree_nodes(rows: list[dict]) -> list[dict]:
    """Prefix-tree nodes of `rows` (`path`, `sizes`, `conv_id`, `n`, `ends`), sorted by `path`, each path once.

    Nodes that hold the first or last row are open and have a `name`: their sums leave out open nodes below them.
    """
    root = RadixNode(b"", None)
    for number, row in enumerate(rows):
        insert(root, row["path"], number)
    names = {0: _prefix_keys(rows[0]["path"]), len(rows) - 1: _prefix_keys(rows[-1]["path"])}
    out: list[dict] = []

    def emit(below: _Below, depth: int, ends: str) -> None:
        name = None
        for edge in {below.first, below.last} & names.keys():
            name, parent = names[edge][depth], names[edge][depth - 1] if depth else None
        size = rows[below.first]["sizes"][depth - 1] if depth else 0
        node = {"conv_id": below.conv, "depth": depth, "parent_conv_id": None, "n_convs": below.count, "n_children": len(below.tops),
                "n_leaves": below.leaves, "saved_tokens": below.saved, "ends_sha256": ends, "name": name, "parent": None, "bytes": size}
        for child in below.tops:
            if name is None:
                child["parent_conv_id"] = below.conv
            else:
                child["parent"] = name
        if name is None:
            node["n_leaves"] = below.leaves = below.leaves or 1
            node["saved_tokens"] = below.saved = below.saved + (below.count - 1) * size
            below.tops = [node]
        else:
            node["parent"] = parent
            below.leaves, below.saved, below.tops = 0, 0, []
        out.append(node)

    def finish(node: RadixNode, end: int, start: int, parts: list[_Below]) -> _Below:
        """Emit the whole turns that end in the bytes from `start` to `end`, the deepest first."""
        below = _Below()
        for part in parts:
            below.add(part)
        ends = NO_IDS
        if node.row is not None:
            row, own = rows[node.row], _Below()
            own.first = own.last = node.row
            own.conv, own.count, ends = row["conv_id"], row["n"], row["ends"]
            below.add(own)
        for depth in range(end // TURN_BYTES, -(-start // TURN_BYTES) - 1, -1):
            emit(below, depth, ends if depth * TURN_BYTES == end else NO_IDS)
        return below

    # Depth first without recursion, as keys may be long: each entry is a node, where its bytes start and its children's results.
    stack = [(root, 0, len(root.prefix), iter(root.children.in_order()), [])]
    while stack:
        node, start, end, children, parts = stack[-1]
        child = next(children, None)
        if child is not None:
            stack.append((child, end + 1, end + 1 + len(child.prefix), iter(child.children.in_order()), []))
            continue
        stack.pop()
        result = finish(node, end, start, parts)
        if stack:
            stack[-1][4].append(result)
    return out


def _trees(batches: Iterator[pa.RecordBatch], tree_keys: int) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if len(rows) >= tree_keys or size >= TREE_BYTES:
                yield pa.RecordBatch.from_pylist(tree_nodes(rows), _NODES)
                rows, size = [], 0
            rows.append(row)
            size += len(row["path"])
    if rows:
        yield pa.RecordBatch.from_pylist(tree_nodes(rows), _NODES)


_GROUPS = pa.schema([("conv_id", pa.int64()), ("n", pa.int64()), ("ends", pa.string())])


def _equal_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per group of equal conversations, which come sorted by id: the first id, their number and the digest of all ids."""
    key, first, n, digest = None, None, 0, None
    for batch in batches:
        out = []
        for path, conv in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist()):
            if path == key:
                digest.update(b",%d" % conv)
                n += 1
                continue
            if n:
                out.append({"conv_id": first, "n": n, "ends": digest.hexdigest()})
            key, first, n, digest = path, conv, 1, hashlib.sha256(b"%d" % conv)
        yield pa.RecordBatch.from_pylist(out, _GROUPS)
    if n:
        yield pa.RecordBatch.from_pylist([{"conv_id": first, "n": n, "ends": digest.hexdigest()}], _GROUPS)


def conversations(turns: DataFrame) -> DataFrame:
    """`conv_id` and `turns` (`role`, `text`) in the order of `turn`, nulls first and ties by role and text; null roles and texts are empty."""
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    return ordered.select("conv_id", F.transform("rows", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _whole_open_nodes(parts: DataFrame) -> DataFrame:
    """Open nodes with the figures of all ranges and of the open nodes below them.

    Sums go up the tree in rounds: each round adds what lies twice as far below as the last one did.
    """
    nodes = parts.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("closed"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
        F.max(F.struct((F.col("ends_sha256") != NO_IDS).alias("some"), "ends_sha256")).alias("ends"), F.first("bytes").alias("bytes"),
    )
    open_children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("opened"))
    children = F.col("closed") + F.coalesce("opened", F.lit(0))
    nodes = nodes.join(open_children, "name", "left").select(
        "name", "conv_id", "depth", "parent", F.col("parent").alias("above"), "n_convs", children.alias("n_children"),
        (F.col("n_leaves") + (children == 0).cast("long")).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"), F.col("ends.ends_sha256").alias("ends_sha256"),
    ).checkpoint()
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    for _ in range(deepest.bit_length()):
        below = nodes.groupBy(F.col("above").alias("name")).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        further = nodes.select(F.col("name").alias("above"), F.col("above").alias("further"))
        nodes = nodes.join(below, "name", "left").join(further, "above", "left").select(
            "name", "conv_id", "depth", "parent", F.col("further").alias("above"), "n_convs", "n_children",
            (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"), "ends_sha256",
        ).checkpoint()
    return nodes.drop("above")


def prefix_nodes(convs: DataFrame, tree_keys: int = TREE_KEYS) -> DataFrame:
    """One row per node of the prefix tree of `convs` (`conv_id`, `turns`: array of `role` and `text`).

    A node stands for the conversations that start with the same `depth` turns; `conv_id` is the smallest of them and
    names it together with `depth`. `n_children` are the different next turns, `n_leaves` the childless nodes at or below
    it. `saved_tokens` counts, at or below it, the bytes of text that need not be repeated when shared turns are stored
    once. `ends_sha256` is the digest of the ids, in order, that end here. Conversations without turns end at the root.
    Without conversations there are no nodes. A row without `conv_id` is no conversation.
    """
    spark = convs.sparkSession
    path = session.new_run_dir(spark, "turn_trie")
    turn = lambda t: F.substring(F.sha2(F.concat(F.char_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]), 256), 1, 2 * TURN_BYTES)
    keyed = convs.where("conv_id is not null").select(
        "conv_id", F.unhex(F.array_join(F.transform("turns", turn), "")).alias("path"),
        F.transform("turns", lambda t: F.octet_length(t["text"]).cast("long")).alias("sizes"),
    )
    keyed.write.parquet(f"{path}/keys")
    keys = spark.read.parquet(f"{path}/keys")
    groups = keys.select(F.sha2("path", 256).alias("key"), "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    distinct = groups.mapInArrow(_equal_conversations, "conv_id long, n long, ends string").join(keys, "conv_id")
    sorted_keys = distinct.repartitionByRange("path").sortWithinPartitions("path").select("path", "sizes", "conv_id", "n", "ends")
    sorted_keys.mapInArrow(lambda batches: _trees(batches, tree_keys), _NODES_DDL).write.parquet(f"{path}/nodes")
    nodes = spark.read.schema(_NODES_DDL).parquet(f"{path}/nodes")
    opened = _whole_open_nodes(nodes.where("name is not null"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    rest = nodes.where("name is null").select(*columns, "parent").unionByName(opened.select(*columns[:2], F.lit(None).cast("long").alias("parent_conv_id"), *columns[3:], "parent"))
    parents = opened.select(F.col("name").alias("parent"), F.col("conv_id").alias("open_parent"))
    return rest.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "open_parent")).select(*columns)
