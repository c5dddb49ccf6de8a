"""Which beginnings conversations share, as a trie of turns built the way burst tries are.

A conversation is a string of turn codes.  Equal ones are one string with a count.  Strings lie in containers, at first
all in one under the root.  A container with too many turns bursts: its strings move into one container for each next
turn, behind the beginning that all of them share.  What is left are containers of bounded size.  Each is sorted and
swept once, which gives its nodes.  The few heads above them add up what their containers report.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint

#: Turns that a container may hold, counted below its head, before it bursts.
CONTAINER_TURNS = 20_000
#: Ids joined to one text before those of equal conversations meet.
IDS_A_PART = 500

#: Bytes of a turn's code: the MD5 digest of role and text, and the text's length.
CODE, DIGEST = 20, 16

_STRINGS = "path binary, first long, n_convs long, ids string"
_NODE = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_SUMS = ["conv_id", "n_convs", "n_leaves", "saved_tokens"]
NO_IDS = hashlib.sha256().hexdigest()


def _rows(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for part in parts:
        yield from zip(*(column.to_pylist() for column in part.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of about ``size`` rows."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_STRING_TYPES = pa.schema([("path", pa.binary()), ("first", pa.int64()), ("n_convs", pa.int64()), ("ids", pa.string())])


def _join_ids(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of equal conversations, sorted by path and id, as comma-joined texts of IDS_A_PART ids at most."""
    def joined() -> Iterator[tuple]:
        for path, rows in groupby(_rows(parts), key=lambda r: r[0]):
            ids: list[int] = []
            for _, conv_id in rows:
                ids.append(conv_id)
                if len(ids) == IDS_A_PART:
                    yield path, ids[0], len(ids), ",".join(map(str, ids))
                    ids = []
            if ids:
                yield path, ids[0], len(ids), ",".join(map(str, ids))
    return _batches(joined(), _STRING_TYPES, 2_000)


def _digest_ids(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One string for each path, with the digest of all its ids; the texts pass by one at a time."""
    def digested() -> Iterator[tuple]:
        for path, rows in groupby(_rows(parts), key=lambda r: r[0]):
            digest, first, count = hashlib.sha256(), None, 0
            for _, at, n, ids in rows:
                digest.update((("," if count else "") + ids).encode())
                first, count = at if first is None else first, count + n
            yield path, first, count, digest.hexdigest()
    return _batches(digested(), _STRING_TYPES, 10_000)


def _turn_chars(path: bytes, depth: int) -> int:
    """Characters in the turn that leads to ``depth``."""
    return int.from_bytes(path[depth * CODE - CODE + DIGEST:depth * CODE], "big") if depth else 0


def sweep(strings: Iterator[tuple[bytes, int, int, str]], top: int) -> list[list]:
    """The nodes of one container, whose head has depth ``top``, from its sorted strings.

    A node is ``[conv_id, depth, n_convs, n_children, n_leaves, saved_tokens, ends_sha256, place of its parent]``.
    """
    nodes: list[list] = []
    open_: list[tuple[int, int]] = []  # places of the nodes on the way to the current string, and their last turn's length

    def close(depth: int) -> None:
        while len(open_) > depth:
            at, chars = open_.pop()
            node = nodes[at]
            node[4] = node[4] or 1
            node[5] += (node[2] - 1) * chars
            if open_:
                parent = nodes[open_[-1][0]]
                parent[0] = node[0] if parent[0] is None else min(parent[0], node[0])
                parent[2] += node[2]
                parent[3] += 1
                parent[4] += node[4]
                parent[5] += node[5]

    before = b""
    for path, first, n, ends in strings:
        size = len(path) // CODE
        shared = 0
        while shared < len(open_) and path[(top + shared - 1) * CODE:(top + shared) * CODE] == before[
                (top + shared - 1) * CODE:(top + shared) * CODE] and top + shared <= size:
            shared += 1
        close(shared)
        for depth in range(top + shared, size + 1):
            nodes.append([None, depth, 0, 0, 0, 0, NO_IDS, open_[-1][0] if open_ else None])
            open_.append((len(nodes) - 1, _turn_chars(path, depth)))
        last = nodes[open_[-1][0]]
        last[0], last[2], last[6] = first, n, ends
        before = path
    close(0)
    return nodes


_NODE_TYPES = pa.schema([
    *((c, pa.int64()) for c in ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")),
    ("ends_sha256", pa.string()), ("parent_conv_id", pa.int64()), ("above", pa.binary())])


def _sweep_containers(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of the containers in a task, which come one after the other, sorted by path."""
    def found() -> Iterator[tuple]:
        for (top, head), rows in groupby(_rows(parts), key=lambda r: (r[0], r[1][:r[0] * CODE])):
            nodes = sweep((r[1:] for r in rows), top)
            for node in nodes:
                inside = node[7] is not None
                yield *node[:7], nodes[node[7]][0] if inside else None, None if inside or not top else head[:-CODE]
    return _batches(found(), _NODE_TYPES, 20_000)


def _begin(path: str | Column, depth: str | Column) -> Column:
    """The first ``depth`` turns of a path."""
    return F.substring(path, F.lit(1), F.col(depth) * CODE if isinstance(depth, str) else depth * CODE)


def turn_strings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``path, first, n_convs, ids``: each distinct sequence of turns, the smallest id that has it, how many do, and the
    digest of their ids."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    code = F.concat(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text)),
                    F.lpad(F.lower(F.hex(F.length(text))), 8, "0"))
    coded = turns.where("conv_id is not null").select("conv_id", F.struct("turn", code.alias("code")).alias("turn"))
    if conversations is not None:
        coded = coded.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    path = F.unhex(F.array_join(F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["code"]), ""))
    paths = checkpoint(coded.groupBy("conv_id").agg(path.alias("path")).select("path", "conv_id"))
    joined = (paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
              .mapInArrow(_join_ids, _STRINGS))
    return joined.repartition("path").sortWithinPartitions("path", "first").mapInArrow(_digest_ids, _STRINGS)


def _shared_turns(low: str, high: str) -> Column:
    """How many turns two paths have in common from the start."""
    most = (F.least(F.octet_length(low), F.octet_length(high)) / CODE).cast("int")
    differ = F.filter(F.sequence(F.lit(1), most), lambda k: F.substring(low, (k - 1) * CODE + 1, F.lit(CODE))
                      != F.substring(high, (k - 1) * CODE + 1, F.lit(CODE)))
    return F.when(most == 0, 0).otherwise(F.coalesce(F.get(differ, F.lit(0)) - 1, most))


def turn_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, null first and ties by their content; a null role or text counts as empty.
    ``conversations(conv_id)`` may name more, which then have no turns.  Rows without ``conv_id`` take no part, repeated
    rows are turns of their own, and other columns are ignored.  Without conversations there are no nodes.  The codes of
    a single conversation, 20 bytes a turn, have to fit a row; its texts don't.

    Returns ``conv_id`` (the smallest with this beginning), ``depth`` (its turns), ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (characters that need not be stored or read again if each beginning
    is kept once, over the node's subtree) and ``ends_sha256`` (of the sorted ids of the conversations that end here).
    """
    held = checkpoint(turn_strings(turns, conversations).withColumn("top", F.lit(0)))
    closed, heads, ended = [], [], []
    while True:
        key = _begin("path", "top").alias("head")
        size = F.sum(F.octet_length("path") / CODE - F.col("top") + 1)
        full = held.groupBy("top", key).agg(size.alias("turns"), F.min("path").alias("low"), F.max("path").alias("high"))
        full = checkpoint(full.where((F.col("turns") > CONTAINER_TURNS) & (F.col("low") != F.col("high")))
                          .select("head", "top", F.col("low").alias("path"), _shared_turns("low", "high").alias("last")))
        if full.isEmpty():
            closed.append(held)
            break
        heads.append(full.select("top", "last", _begin("path", "last").alias("path")))
        moved = checkpoint(held.withColumn("head", _begin("path", "top"))
                           .join(full.select("head", "last"), "head", "left").drop("head"))
        closed.append(moved.where("last is null").drop("last"))
        ended.append(moved.where(F.octet_length("path") == F.col("last") * CODE))
        held = moved.where(F.octet_length("path") > F.col("last") * CODE).withColumn("top", F.col("last") + 1).drop("last")
    strings = closed[0]
    for more in closed[1:]:
        strings = strings.unionByName(more)
    swept = (strings.select("top", "path", "first", "n_convs", "ids").repartition("top", _begin("path", "top"))
             .sortWithinPartitions("top", "path").mapInArrow(_sweep_containers, f"{_NODE}, parent_conv_id long, above binary"))
    if not heads:
        return _result(swept)
    swept = checkpoint(swept)
    reports = swept.where("above is not null").select("above", *_SUMS, F.lit(1).alias("children"), F.lit(NO_IDS).alias("ends"))
    upper = None
    for head, end in zip(reversed(heads), reversed(ended)):
        here = end.select(F.col("path").alias("above"), F.col("first").alias("conv_id"), "n_convs", F.lit(0).alias("n_leaves"),
                          F.lit(0).alias("saved_tokens"), F.lit(0).alias("children"), F.col("ids").alias("ends"))
        sums = reports.unionByName(here).groupBy("above").agg(
            F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in (*_SUMS[1:], "children")),
            F.max(F.when(F.col("ends") != NO_IDS, F.col("ends"))).alias("ends"))
        nodes = checkpoint(_chain(head.join(sums, F.col("path") == F.col("above")).drop("above")))
        upper = nodes if upper is None else upper.unionByName(nodes)
        reports = reports.unionByName(nodes.where("above is not null").select(
            "above", *_SUMS, F.lit(1).alias("children"), F.lit(NO_IDS).alias("ends")))
    parents = upper.where("path is not null").select(F.col("path").alias("above"), F.col("conv_id").alias("head_conv_id"))
    nodes = swept.unionByName(upper.drop("path"))
    tops = nodes.where("above is not null").join(parents, "above").withColumn("parent_conv_id", F.col("head_conv_id"))
    return _result(nodes.where("above is null")).unionByName(_result(tops))


def _chain(heads: DataFrame) -> DataFrame:
    """The nodes from depth ``top`` to ``last`` on the way to each head; all have the same conversations."""
    chars = F.transform(F.sequence("top", "last"), lambda k: F.when(k == 0, F.lit(0).cast("long")).otherwise(
        F.conv(F.hex(F.substring("path", (k - 1) * CODE + DIGEST + 1, F.lit(CODE - DIGEST))), 16, 10).cast("long")))
    below = F.aggregate(F.slice("chars", F.col("at") + 1, F.size("chars")), F.lit(0).cast("long"), lambda a, b: a + b)
    last, first = F.col("depth") == F.col("last"), F.col("at") == 0
    rows = heads.withColumn("chars", chars).select("*", F.posexplode(F.sequence("top", "last")).alias("at", "depth"))
    return rows.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "n_convs",
        F.when(last, F.col("children")).otherwise(1).cast("long").alias("n_children"), "n_leaves",
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * below).alias("saved_tokens"),
        F.when(last, F.coalesce("ends", F.lit(NO_IDS))).otherwise(NO_IDS).alias("ends_sha256"),
        F.when(~first, F.col("conv_id")).alias("parent_conv_id"),
        F.when(first & (F.col("depth") > 0), _begin("path", F.col("depth") - 1)).alias("above"),
        F.when(last, F.col("path")).alias("path"))


def _result(nodes: DataFrame) -> DataFrame:
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
