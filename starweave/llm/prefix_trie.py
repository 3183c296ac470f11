"""Shared prefixes of conversations, found with z-fast tries.

A node stands for a distinct sequence of first turns.  Every turn prefix has a key, a digest
chained over its turns.  Each task inserts its conversations in batches into a compacted trie,
whose edges cover many turns.  The trie hashes each compacted node by one handle: the key at the
two-fattest depth of its edge, the number there with the most trailing zero bits.  A fat binary
search over the handles finds where a conversation leaves the trie, with few look-ups however
long it is.  The edges are then expanded into nodes, and Spark merges the nodes of all tries.

Merging tells where each conversation leaves the trie of all conversations with smaller ids: it
owns the nodes behind that point and shares those before it.  Every figure of a subtree is a sum
over its members of what follows from this point, so a second round of tries adds them up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.session import checkpoint_dir

KEY_BYTES = 16
#: Turns that one trie holds; a task starts another one beyond it.
TRIE_TURNS = 1 << 18
ROWS = 4096


class Path(NamedTuple):
    """A conversation: key of every prefix and bytes of text up to it, from depth 0 on; and where
    it leaves the trie of smaller ids (depth, owner of that node), and the leaves it adds."""

    id: int
    keys: bytes
    size: list[int]
    exit: int = -1
    exit_owner: int | None = None
    leaves: int = 0

    def key(self, depth: int) -> bytes:
        return self.keys[depth * KEY_BYTES:(depth + 1) * KEY_BYTES]

    @property
    def depth(self) -> int:
        return len(self.keys) // KEY_BYTES - 1


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] with the most trailing zero bits."""
    return high & -1 << ((low ^ high).bit_length() - 1)


class Trie:
    """Compacted nodes, each with the depths (begin, end] that its edge covers."""

    def __init__(self) -> None:
        self.path: list[Path | None] = [None]
        self.begin, self.end, self.parent = [-1], [0], [-1]
        self.handles: dict[bytes, int] = {}
        self.heads: dict[bytes, int] = {}
        self.members: list[tuple[Path, int]] = []
        self.turns = 0

    def _hash(self, node: int) -> None:
        path, begin = self.path[node], self.begin[node]
        self.handles[path.key(two_fattest(begin, self.end[node]))] = node
        self.heads[path.key(begin + 1)] = node

    def _add(self, path: Path, begin: int, end: int, parent: int) -> int:
        self.path.append(path)
        self.begin.append(begin)
        self.end.append(end)
        self.parent.append(parent)
        self._hash(len(self.end) - 1)
        return len(self.end) - 1

    def exit(self, path: Path) -> tuple[int, int]:
        """The deepest compacted node that shares a turn with the conversation, and how far it does."""
        low, high, node = 0, path.depth, 0
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(path.key(middle))
            if found is None:
                high = middle - 1
            else:
                node, low = found, self.end[found]
        end = self.end[node]
        if end < path.depth and (node == 0 or path.key(end) == self.path[node].key(end)):
            node = self.heads.get(path.key(end + 1), node)
        low, high = max(self.begin[node], 0), min(self.end[node], path.depth)
        while low < high:
            middle = (low + high + 1) // 2
            if path.key(middle) == self.path[node].key(middle):
                low = middle
            else:
                high = middle - 1
        return node, low

    def insert(self, batch: Iterable[Path]) -> None:
        for path in batch:
            self.path[0] = self.path[0] or path
            node, depth = self.exit(path)
            if depth < self.end[node]:
                node = self._split(node, depth)
            if depth < path.depth:
                node = self._add(path, depth, path.depth, node)
            self.members.append((path, node))
            self.turns += path.depth + 1

    def _split(self, node: int, depth: int) -> int:
        upper = self._add(self.path[node], self.begin[node], depth, self.parent[node])
        self.begin[node], self.parent[node] = depth, upper
        self._hash(node)
        return upper

    def bottom_up(self) -> list[int]:
        return sorted(range(len(self.end)), key=self.end.__getitem__, reverse=True)

    def first_members(self) -> tuple[list[Path], list[int]]:
        """Member with the smallest id, and number of members, of each compacted node."""
        first: list[Path | None] = [None] * len(self.end)
        count = [0] * len(self.end)

        def join(node: int, path: Path, n: int) -> None:
            count[node] += n
            if first[node] is None or path.id < first[node].id:
                first[node] = path

        for path, node in self.members:
            join(node, path, 1)
        for node in self.bottom_up():
            if node:
                join(self.parent[node], first[node], count[node])
        return first, count


def owned_nodes(trie: Trie) -> Iterator[tuple]:
    """Key, parent's key, depth, smallest member, and whether a longer conversation follows."""
    first, _ = trie.first_members()
    inner = set(trie.parent)
    for node, path in enumerate(first):
        for d in range(trie.begin[node] + 1, trie.end[node] + 1):
            yield path.key(d), path.key(d - 1) if d else None, d, path.id, d < trie.end[node] or node in inner


def node_sums(trie: Trie) -> Iterator[tuple]:
    """Key, depth, smallest member, its parent's owner, and the sums over the trie's members."""
    first, count = trie.first_members()
    saved, leaves, children = ([0] * len(trie.end) for _ in range(3))
    for path, node in trie.members:
        saved[node] += path.size[path.exit] if path.exit >= 0 else 0
        leaves[node] += path.leaves
    for node in trie.bottom_up():
        if node:
            parent = trie.parent[node]
            saved[parent] += saved[node]
            leaves[parent] += leaves[node]
            # Of the members below an edge, only the smallest can leave before the edge's end.
            children[parent] += first[node].exit <= trie.begin[node]
    for node, path in enumerate(first):
        for d in range(trie.begin[node] + 1, trie.end[node] + 1):
            owner = path.id if path.exit < d - 1 else path.exit_owner if path.exit == d - 1 else None
            total, sharing = saved[node], count[node]
            if path.exit < d:
                total -= path.size[path.exit] if path.exit >= 0 else 0
                sharing -= 1
            yield (path.key(d), d, path.id, owner, count[node],
                   children[node] if d == trie.end[node] else int(path.exit <= d), leaves[node],
                   total - sharing * (path.size[d - 1] if d else 0))


def _tries(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[Trie]:
    trie = Trie()
    for batch in batches:
        paths = [Path(*row.values()) for row in batch.to_pylist()]
        while paths:
            room = next((i for i, n in enumerate(accumulate(p.depth + 1 for p in paths), 1)
                         if trie.turns + n >= most), len(paths))
            trie.insert(paths[:room])
            paths = paths[room:]
            if trie.turns >= most:
                yield trie
                trie = Trie()
    if trie.members:
        yield trie


def _expanded(nodes: Callable[[Trie], Iterator[tuple]], names: list[str], kinds: list[pa.DataType],
              trie_turns: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trie in _tries(batches, trie_turns):
            rows: list[tuple] = []
            for row in nodes(trie):
                rows.append(row)
                if len(rows) == ROWS:
                    yield _batch(rows, names, kinds)
                    rows = []
            yield _batch(rows, names, kinds)
    return expand


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _chained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from the digests and sizes of its turns, which come in order."""
    done: list[tuple] = []
    current, keys, sizes = None, bytearray(), []
    for batch in batches:
        for conv, digest, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if conv != current:
                if sizes:
                    done.append((current, bytes(keys), sizes))
                current, keys, sizes = conv, bytearray(KEY_BYTES), [0]
            if digest is not None:
                keys += hashlib.blake2b(keys[-KEY_BYTES:] + digest, digest_size=KEY_BYTES).digest()
                sizes.append(sizes[-1] + size)
        if done:
            yield _batch(done, ["id", "keys", "size"], [pa.int64(), pa.binary(), pa.list_(pa.int64())])
            done = []
    if sizes:
        yield _batch([(current, bytes(keys), sizes)], ["id", "keys", "size"],
                     [pa.int64(), pa.binary(), pa.list_(pa.int64())])


def _listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined ids of each run of equal keys, batch by batch."""
    for batch in batches:
        rows: list[tuple] = []
        keys, ids = (c.to_pylist() for c in batch.columns)
        begin = 0
        for i in range(1, len(keys) + 1):
            if i == len(keys) or keys[i] != keys[begin]:
                rows.append((keys[begin], ids[begin], ",".join(map(str, ids[begin:i]))))
                begin = i
        yield _batch(rows, ["key", "first", "ids"], [pa.binary(), pa.int64(), pa.string()])


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's lists, which come in order; only the state of the hash is held."""
    current, state = None, None
    for batch in batches:
        rows = []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if key == current:
                state.update(b"," + ids.encode())
                continue
            if state:
                rows.append((current, state.hexdigest()))
            current, state = key, hashlib.sha256(ids.encode())
        yield _batch(rows, ["key", "ends_sha256"], [pa.binary(), pa.string()])
    if state:
        yield _batch([(current, state.hexdigest())], ["key", "ends_sha256"], [pa.binary(), pa.string()])


def _ends(paths: DataFrame) -> DataFrame:
    """Checksum of the ids of the conversations that end at each node."""
    last = paths.select(F.substring("keys", -KEY_BYTES, KEY_BYTES).alias("key"), "id")
    lists = (last.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
             .mapInArrow(_listed, "key binary, first long, ids string"))
    return (lists.repartition("key").sortWithinPartitions("key", "first")
            .mapInArrow(_hashed, "key binary, ends_sha256 string"))


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                    order_col: str = "turn", role_col: str = "role", text_col: str = "text",
                    trie_turns: int = TRIE_TURNS) -> DataFrame:
    """Every distinct sequence of first turns, with what it would save to process it once.

    A turn is its role and text; null is empty.  Turns stand in the order of ``order_col``, null
    first, ties by content.  ``conversations`` may list further ids, whose conversations have no
    turn unless ``turns`` holds some.  Rows without an id take no part; no conversation, no row.

    Returns for each node ``conv_id`` (smallest id of a conversation that starts with it),
    ``depth`` (turns, from 0), ``parent_conv_id`` (the parent's ``conv_id``; null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the subtree),
    ``saved_tokens`` (bytes of text in the subtree that an earlier conversation holds already) and
    ``ends_sha256`` (SHA-256 of the ids of the conversations that end here, in order, with commas).

    Texts are hashed where they are read and never shuffled.  One task follows the digests of a
    single conversation; no other group is gathered.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select(F.col(id_col).cast("long").alias("id"), F.lit(1).alias("kind"), F.col(order_col).alias("turn"),
                        F.unhex(F.sha2(content, 256)).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).cast("long").alias("id"), F.lit(0).alias("kind")),
                                allowMissingColumns=True)
    paths = (rows.where("id IS NOT NULL").repartition("id")
             .sortWithinPartitions("id", "kind", F.asc_nulls_first("turn"), "digest").select("id", "digest", "size")
             .mapInArrow(_chained, "id long, keys binary, size array<long>").checkpoint())

    nodes = (paths.mapInArrow(_expanded(owned_nodes, ["key", "parent", "depth", "id", "inner"],
                                        [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()], trie_turns),
                              "key binary, parent binary, depth long, id long, inner boolean")
             .groupBy("key").agg(F.min("id").alias("id"), F.first("depth").alias("depth"),
                                 F.first("parent").alias("parent"), F.max("inner").alias("inner")).checkpoint())
    exits = nodes.groupBy("id").agg(F.min(F.struct("depth", "parent")).alias("own"),
                                    F.count_if(~F.col("inner")).alias("leaves"))
    exits = exits.select("id", (F.col("own.depth") - 1).alias("exit"), F.col("own.parent").alias("key"), "leaves").join(
        nodes.select("key", F.col("id").alias("exit_owner")), "key", "left")
    left = paths.join(exits, "id", "left").select(
        "id", "keys", "size", F.coalesce("exit", F.size("size").cast("long") - 1).alias("exit"), "exit_owner",
        F.coalesce("leaves", F.lit(0)).alias("leaves"))

    names = ["key", "depth", "id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    sums = left.mapInArrow(_expanded(node_sums, names, [pa.binary()] + [pa.int64()] * 7, trie_turns),
                           "key binary, " + ", ".join(f"{n} long" for n in names[1:]))
    merged = sums.groupBy("key").agg(F.min(F.struct("id", "parent_conv_id")).alias("owner"), F.first("depth").alias("depth"),
                                     *[F.sum(n).alias(n) for n in names[4:]])
    return merged.join(_ends(paths), "key", "left").select(
        F.col("owner.id").alias("conv_id"), "depth", "owner.parent_conv_id", *names[4:],
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
