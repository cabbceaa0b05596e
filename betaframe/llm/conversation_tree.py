"""The prefix tree of conversations: which openings they share, and what sharing them saves.

Conversations are sorted by their turns, so those with a common opening lie
side by side, and how many turns two neighbours share says where their paths
part. Each partition joins its neighbours in descending order of that depth
(union-find); every join makes a branching node. Only openings of a partition's
first and last conversation can go on in another partition. These are set aside
as a small contracted forest, merged over all partitions, and put back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from betaframe.functions.joins import broadcast_bounded
from betaframe.llm.tables import read_table
from betaframe.plans.session import run_folder

DIGEST = 16
# Turns handled by one task, about 100 bytes each.
TASK_TURNS = 400_000
# Conversation ids in one row of a list that is hashed across partitions.
CHUNK_IDS = 500
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()

NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, node binary, parent binary, last_size long, ends array<string>"
)


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): each turn's digest and length, by ``turn`` with nulls first.

    Null roles and texts are empty. Turns of equal number are ordered by digest.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).cast("long").alias("size"))
    turns = F.sort_array(F.collect_list(turn))
    turns = F.transform(turns, lambda t: F.struct(t.digest.alias("digest"), t.size.alias("size")))
    return conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns.alias("turns"))


def with_shared_openings(turns: DataFrame, base: Column, length: Column, longest: int) -> DataFrame:
    """``turns`` with the first ``length`` turns of each conversation replaced by those of conversation ``base``.

    A missing base has no turns, a short one gives what it has; ``longest`` bounds ``length``.
    """
    bases = turns.select(F.col("conv_id").alias("base"), F.slice("turns", 1, longest).alias("opening"))
    joined = turns.withColumn("base", base).withColumn("length", length).join(bases, "base", "left")
    opening = F.coalesce(F.expr("slice(opening, 1, length)"), F.expr("slice(turns, 1, 0)"))
    own = F.expr("slice(turns, length + 1, greatest(size(turns) - length, 0))")
    return joined.select("conv_id", F.concat(opening, own).alias("turns"))


@dataclass
class Branch:
    """A subtree whose top node, at ``depth``, may still gain members and children."""

    depth: int
    conv_id: int
    n_convs: int
    first: int
    last: int
    ends: list[int] = field(default_factory=list)
    children: list[int] = field(default_factory=list)
    n_leaves: int = 0
    saved: int = 0

    def join(self, other: "Branch") -> None:
        """Take in a subtree with the same top node."""
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.first, self.last = min(self.first, other.first), max(self.last, other.last)
        self.ends = self.ends or other.ends
        small, self.children = sorted((self.children, other.children), key=len)
        self.children += small
        self.n_leaves += other.n_leaves
        self.saved += other.saved


def _sha256(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() if ids else EMPTY_SHA256


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many leading digests two keys have in common."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * DIGEST : middle * DIGEST] == b[low * DIGEST : middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


def partition_forest(keys: list[bytes], ids: list[int], sizes: list[list[int]]) -> list[list]:
    """All nodes of sorted conversations, as rows of ``NODE``.

    Openings of the first and last conversation are open: they have a ``node``
    key, and leave out what their open children add. Children of open nodes
    name them in ``parent`` instead of ``parent_conv_id``.
    """
    branches: list[Branch] = []
    texts: list[bytes] = []
    rows: list[int] = []
    for at, (key, conv_id) in enumerate(zip(keys, ids)):
        if not texts or texts[-1] != key:
            here = len(texts)
            branches.append(Branch(len(key) // DIGEST, conv_id, 0, here, here))
            texts.append(key)
            rows.append(at)
        branches[-1].n_convs += 1
        branches[-1].conv_id = min(branches[-1].conv_id, conv_id)
        branches[-1].ends.append(conv_id)
    last = len(texts) - 1
    edges = [_shared_turns(texts[at], texts[at + 1]) for at in range(last)]
    nodes: list[list] = []
    chains: dict[int, list[bytes]] = {}

    def node_key(sequence: int, depth: int) -> bytes:
        """A digest of the first ``depth`` turns, equal in every partition."""
        if sequence not in chains:
            chain = [b"\0" * DIGEST]
            for at in range(0, len(texts[sequence]), DIGEST):
                chain.append(hashlib.md5(chain[-1] + texts[sequence][at : at + DIGEST]).digest())
            chains[sequence] = chain
        return chains[sequence][depth]

    def lift(branch: Branch, depth: int) -> None:
        """Complete the nodes of ``branch`` below ``depth``; it stands for its ancestor there afterwards."""
        while branch.depth > depth:
            complete(branch)
            branch.depth -= 1

    def complete(branch: Branch) -> None:
        is_open = branch.first == 0 or branch.last == last
        size = sizes[rows[branch.first]][branch.depth - 1] if branch.depth else 0
        key = node_key(0 if branch.first == 0 else last, branch.depth) if is_open else None
        for child in branch.children:
            if is_open:
                nodes[child][9] = key
            else:
                nodes[child][2] = branch.conv_id
        n_children = sum(nodes[child][8] is None for child in branch.children)
        node = [branch.conv_id, branch.depth, None, branch.n_convs, n_children, branch.n_leaves, branch.saved, None, key, None, size, None]
        if is_open:
            # What lies below an open node is added up again once all partitions have met.
            ids = branch.ends
            node[11] = [",".join(map(str, ids[at : at + CHUNK_IDS])) for at in range(0, len(ids), CHUNK_IDS)]
            branch.n_leaves = branch.saved = 0
        else:
            node[7] = _sha256(branch.ends)
            node[5] = branch.n_leaves = branch.n_leaves or 1
            node[6] = branch.saved = branch.saved + (branch.n_convs - 1) * size
        branch.children, branch.ends = [len(nodes)], []
        nodes.append(node)

    leader = list(range(len(branches)))

    def find(at: int) -> int:
        while leader[at] != at:
            leader[at] = leader[leader[at]]
            at = leader[at]
        return at

    for at in sorted(range(last), key=lambda edge: -edges[edge]):
        left, right = find(at), find(at + 1)
        for side in (left, right):
            lift(branches[side], edges[at])
        if branches[left].n_convs < branches[right].n_convs:
            left, right = right, left
        branches[left].join(branches[right])
        leader[right] = left
    if branches:
        top = branches[find(0)]
        lift(top, 0)
        complete(top)
    return nodes


def merge_open(nodes: list[dict]) -> list[list]:
    """The open nodes of all partitions as complete ones, each once; ``ends_sha256`` is left out.

    Rows of ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, node``.
    """
    merged: dict[bytes, dict] = {}
    for part in nodes:
        node = merged.setdefault(part["node"], part | dict(conv_id=part["conv_id"], n_convs=0, n_children=0, n_leaves=0, saved_tokens=0))
        node["conv_id"] = min(node["conv_id"], part["conv_id"])
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            node[name] += part[name]
    found = []
    for node in sorted(merged.values(), key=lambda node: -node["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["last_size"]
        above = merged.get(node["parent"])
        if above:
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    for node in merged.values():
        above = merged.get(node["parent"])
        totals = [node[name] for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
        found.append([node["conv_id"], node["depth"], above and above["conv_id"], *totals, node["node"]])
    return found


def _batches(rows: list[list], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    for first in range(0, len(rows), size):
        columns = zip(*rows[first : first + size])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def conversation_tree(turns: DataFrame, n_turns: int, task_turns: int = TASK_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations ``turns`` (conv_id, turns of digest and size).

    ``n_turns`` is about how many turns there are; it sets the number of tasks.
    Any number of equal conversations is spread over tasks by their ids. The
    result is as ``NODE`` without its last four columns. A conversation without
    turns is a member of the root; without any conversation there is no root.
    """
    key = F.unhex(F.array_join("turns.digest", ""))
    sorted_rows = turns.select("conv_id", key.alias("key"), F.col("turns.size").alias("sizes"))
    spark = turns.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_turns // task_turns + 1)
    sorted_rows = sorted_rows.repartitionByRange(tasks, "key", "conv_id").sortWithinPartitions("key", "conv_id")
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<string>": pa.list_(pa.string())}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in NODE.split(", "))])

    def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, sizes = [], [], []
        for batch in batches:
            for column, name in ((keys, "key"), (ids, "conv_id"), (sizes, "sizes")):
                column += batch.column(name).to_pylist()
        yield from _batches(partition_forest(keys, ids, sizes), schema)

    path = f"{run_folder(spark, 'conversations')}/nodes"
    sorted_rows.mapInArrow(forest, NODE).write.parquet(path)
    nodes = spark.read.schema(NODE).parquet(path)
    open_nodes = nodes.where("node is not null")

    def merge(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(_batches(merge_open(table.to_pylist()), merged_schema)), merged_schema)

    merged_columns = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, node binary"
    merged_schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in merged_columns.split(", "))])
    # Two paths for each partition, whatever the number of conversations.
    small = open_nodes.drop("ends", "ends_sha256", "parent_conv_id").withColumn("all", F.lit(0))
    merged = small.groupBy("all").applyInArrow(merge, merged_columns).checkpoint()

    def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digest of each node's ids, which arrive in order, one piece after the other."""
        node, state = None, None
        done: list[list] = []
        for batch in batches:
            for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if own != node:
                    if state:
                        done.append([node, state.hexdigest()])
                    node, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
        if state:
            done.append([node, state.hexdigest()])
        yield from _batches(done, pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))

    pieces = open_nodes.select("node", F.explode("ends").alias("ids"))
    pieces = pieces.withColumn("first", F.substring_index("ids", ",", 1).cast("long"))
    ends = pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(hash_ends, "node binary, ends_sha256 string")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    spanning = merged.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)))
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    inner = nodes.where("node is null").join(broadcast_bounded(above, merged.count()), "parent", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    return inner.select(*columns).unionByName(spanning.select(*columns))


def shared_conversation_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of all conversations, each opened by up to five turns of the first one of its hundred."""
    conversations = read_table(spark, tables_dir, "conversations")
    base = F.col("conv_id") - F.col("conv_id") % 100
    length = (F.crc32(F.col("conv_id").cast("string")) % 6).cast("int")
    turns = with_shared_openings(ordered_turns(conversations), base, length, longest=5)
    return conversation_tree(turns, conversations.count())
