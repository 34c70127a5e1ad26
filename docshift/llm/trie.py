"""The prefix trie of conversations: which first turns they share, and what sharing them saves.

1. Every turn becomes a digest, and a conversation the path of its turns' digests.  Equal paths are one, with
   the number of their conversations.
2. Sorted paths are dealt out in shards.  Each shard writes its trie as balanced parentheses: ``find_close``
   ends a node's subtree, the rank of leaf pairs counts its leaves, and cumulative arrays over the nodes
   give members and savings.
3. Only nodes on the paths at a shard's ends, its spines, can lie in other shards too.  A shard counts
   what no shard before it has counted, so the parts of a shared node add up.

Texts don't leave the first step.  A conversation is one row of digests, as it is one path.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshift.llm.components import saved
from docshift.llm.parentheses import Parentheses

DIGEST = 32  # characters per turn in a path
SHARD_TURNS = 1 << 18

NODES = (
    "depth int, node string, parent string, shared boolean, conv_id bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ending string"
)


def gathered(turns: DataFrame) -> DataFrame:
    """(conv_id, turns), one row per conversation, from one row per turn (``conv_id``, ``turn``, ``role``, ``text``).

    Turns come in order, those without a number first; a null role or text is empty.  Turns
    of one number are ordered by role, then text.
    """
    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    entry = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", text("role"), text("text"))
    ordered = F.transform(F.array_sort(F.collect_list(entry)), lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    return turns.groupBy("conv_id").agg(ordered.alias("turns"))


def _common(a: str, b: str) -> int:
    """How many first turns two paths share."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // DIGEST
    at = 0
    while a[at : at + DIGEST] == b[at : at + DIGEST]:
        at += DIGEST
    return at // DIGEST


def _range_min(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The minimum of every ``values[start:stop]``, from minima over ranges of a power of two."""
    out, size, level = np.empty(len(start), values.dtype), stop - start, values
    exponent = np.frexp(size)[1] - 1
    for k in range(int(exponent.max()) + 1):
        own = exponent == k
        out[own] = np.minimum(level[start[own]], level[stop[own] - (1 << k)])
        level = np.minimum(level[: -(1 << k)], level[1 << k :]) if len(level) > 1 << k else level
    return out


def shard_nodes(paths: list[str], sizes: list[np.ndarray], members: np.ndarray, least: np.ndarray, before: str | None, after: str | None) -> pd.DataFrame:
    """The trie nodes of sorted distinct paths, as ``NODES``; ``before`` and ``after`` are the paths next to the shard's.

    ``sizes`` holds the tokens of each turn, ``members`` how many conversations have the path and ``least``
    the smallest of their ids.
    """
    length = np.array([len(p) // DIGEST for p in paths])
    common = np.array([0, *(_common(a, b) for a, b in zip(paths, paths[1:], strict=False))])
    closed, opened = np.append(length[:-1] - common[1:], length[-1] + 1), length - common
    steps = np.repeat(np.tile([1, -1], len(paths)), np.stack([opened, closed], 1).ravel())
    tree = Parentheses(np.concatenate([[1], steps]))
    n = len(tree.opens)
    depth = tree.excess[tree.opens] - 1
    close = tree.find_close(tree.opens)
    stop = tree.opened[close]  # nodes are numbered as they open: a subtree is a range
    own = np.arange(n)
    end = np.cumsum(opened)  # the node at which each path ends

    ends, smallest = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
    ends[end], smallest[end] = members, least
    tokens = np.concatenate([[0], *(s[c:] for s, c in zip(sizes, common, strict=True))]).astype(np.int64)
    known = 0 if before is None else _common(before, paths[0]) + 1  # nodes of the first path that an earlier shard has too
    further = 0 if after is None else _common(paths[-1], after) + 1
    new = own >= known

    total = lambda values: (lambda sums: sums[stop] - sums[own])(np.append(0, np.cumsum(values)))
    n_convs = total(ends)
    leaf = np.append(tree.opens[1:] != tree.opens[:-1] + 1, True)  # pairs that open and close at once
    leaf[-1] &= further <= length[-1]  # the next shard goes on from here
    order = np.argsort(depth, kind="stable")
    rank = depth[order] * n + order
    parent = np.where(depth > 0, order[np.searchsorted(rank, (depth - 1) * n + own) - 1], 0)
    n_children = np.bincount(parent[new & (depth > 0)], minlength=n)
    saving = total(n_convs * tokens - np.where(new, tokens, 0))
    conv_id = _range_min(smallest, own, stop)

    shared = own < known
    last = [int(order[np.searchsorted(rank, d * n + n) - 1]) for d in range(further)]
    shared[last] = True
    name = np.full(n, None, object)
    for path, at in ((paths[0], range(known)), (paths[-1], last)):
        for d, v in enumerate(at):
            name[v] = md5(path[: d * DIGEST].encode()).hexdigest()
    ending = np.full(n, None, object)
    ending[end] = [md5(p.encode()).hexdigest() for p in paths]
    inner = (depth > 0) & ~shared[parent]
    return pd.DataFrame(
        {
            "depth": depth, "node": name, "parent": np.where(depth > 0, name[parent], None), "shared": shared,
            "conv_id": conv_id, "parent_conv_id": pd.Series(conv_id[parent]).astype("Int64").where(inner),
            "n_convs": n_convs, "n_children": n_children, "n_leaves": total(leaf), "saved_tokens": saving, "ending": ending,
        }
    )


def _endings(members: DataFrame) -> DataFrame:
    """(ending, ends_sha256) from (ending, conv_id): SHA-256 of the ids in order, joined by commas.

    The ids of a path are first joined a batch at a time, by the tasks that hold its ranges.  Only the
    joined pieces then meet, and pass through the path's hash one after another.
    """

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch.groupby("ending", sort=False)["conv_id"]
            yield pd.DataFrame({"first": own.first(), "ids": own.agg(lambda ids: ",".join(map(str, ids)))}).reset_index()

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ending, state = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch["ending"], batch["ids"], strict=True):
                if own != ending:
                    if state:
                        done.append((ending, state.hexdigest()))
                    ending, state = own, sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield pd.DataFrame(done, columns=["ending", "ends_sha256"])
        if state:
            yield pd.DataFrame([(ending, state.hexdigest())], columns=["ending", "ends_sha256"])

    pieces = members.repartitionByRange("ending", "conv_id").sortWithinPartitions("ending", "conv_id")
    pieces = pieces.mapInPandas(joined, "ending string, first bigint, ids string")
    return pieces.repartition("ending").sortWithinPartitions("ending", "first").mapInPandas(hashed, "ending string, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from (``conv_id``, ``turns``: array of ``role`` and ``text``).

    Members of a node are the conversations that start with it; those without turns are members of
    the root alone.  ``conv_id`` is the smallest member, and ``depth`` the number of turns, which together name the node;
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children`` and ``n_leaves`` (nodes below without
    children, or the node itself) describe it.  ``saved_tokens`` is what a shared cache of its subtree saves: the
    characters of each node's last text times its members but one.  ``ends_sha256`` digests the ids of the
    conversations that end there, in order, joined by commas.

    Repeated rows count as often as they come.  Rows without ``conv_id`` are ignored, null ``turns`` are none, and a
    null role or text is empty.  An empty table has no nodes.
    """
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    digest = lambda t: F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    rows = conversations.where("conv_id is not null").select(
        "conv_id", F.array_join(F.transform(turns, digest), "").alias("path"), F.transform(turns, lambda t: F.length(text(t))).alias("sizes")
    )
    rows = saved(rows.withColumn("ending", F.md5("path")), "conversation-paths")
    paths = rows.groupBy("path").agg(F.first("sizes").alias("sizes"), F.count("*").alias("members"), F.min("conv_id").alias("least"))
    turns_in_all = rows.agg(F.sum(F.size("sizes") + 1)).first()[0]
    if turns_in_all is None:
        return conversations.sparkSession.createDataFrame([], NODES + ", ends_sha256 string").drop("node", "parent", "shared", "ending")
    shards = max(int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")), turns_in_all // SHARD_TURNS)
    paths = saved(paths.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()), "path-shards")
    # a shard's neighbours are the paths next to it: one pair per shard
    order = F.row_number().over(Window.orderBy("first"))
    ends = paths.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).withColumn("at", order)
    ends = saved(ends, "shard-ends")
    beside = lambda path, step: ends.select((F.col("at") + step).alias("at"), F.col(path).alias("path")).join(ends.select("at", "shard"), "at").select("shard", "path", F.lit(step).alias("side"))
    beside = beside("last", 1).union(beside("first", -1))
    everything = paths.withColumn("side", F.lit(0)).unionByName(beside, allowMissingColumns=True)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows[rows["side"] == 0].sort_values("path")
        before, after = (next(iter(rows["path"][rows["side"] == side]), None) for side in (1, -1))
        return shard_nodes(own["path"].tolist(), own["sizes"].tolist(), own["members"].to_numpy(np.int64), own["least"].to_numpy(np.int64), before, after)

    nodes = saved(everything.groupBy("shard").applyInPandas(build, NODES), "trie-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spines = nodes.where("shared").groupBy("depth", "node").agg(F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), *sums, F.max("ending").alias("ending"))
    spines = saved(spines, "trie-spines")
    every = nodes.where("not shared").drop("shared", "node").unionByName(spines.drop("node"), allowMissingColumns=True)
    above = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    hanging = every.where("parent is not null").join(above, "parent").withColumn("parent_conv_id", F.col("above")).drop("above")
    every = every.where("parent is null").unionByName(hanging)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    ended = every.where("ending is not null").join(_endings(rows.select("ending", "conv_id")), "ending").select(*columns, "ends_sha256")
    return every.where("ending is null").select(*columns, F.lit(sha256(b"").hexdigest()).alias("ends_sha256")).union(ended)
