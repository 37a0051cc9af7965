"""Shared beginnings of conversations as a z-fast trie, grown in batches.

A node of the compacted trie stands for a whole unbranched stretch of turns. It is found by the digest of one prefix,
its handle: the one whose depth within the stretch is divisible by the highest power of two. So a conversation of n
turns finds the place where it leaves the trie with about log2(n) look-ups, each a join. Conversations that leave at
the same place with the same turn are built into one branch, up to ``BATCH`` at a time; the others look again, and
then leave at many places. When all have found their end, totals climb the trie in strides of doubling length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeledger.llm.storage import stored

#: Different conversations that are inserted together at one place.
BATCH = 1000
ROOT = bytes(16)

STEP = "struct<digest: binary, bytes: long>"
#: ``steps`` are the prefixes at the depths from low + 1 to depth; bytes count the text from the first turn on.
NODE_SCHEMA = f"node binary, parent binary, low int, depth int, low_bytes long, steps array<{STEP}>"
STEPS = pa.list_(pa.struct([("digest", pa.binary()), ("bytes", pa.int64())]))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """conv_id and path of every conversation: the digest and text bytes of each prefix, the empty one first."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, path = None, []
        for part in parts:
            done = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in part.columns)):
                if conv_id != key:
                    if path:
                        done.append((key, path))
                    key, path = conv_id, [{"digest": ROOT, "bytes": 0}]
                role, text = (role or "").encode(), (text or "").encode()
                turn = path[-1]["digest"] + len(role).to_bytes(8) + role + text
                path.append({"digest": hashlib.blake2b(turn, digest_size=16).digest(),
                             "bytes": path[-1]["bytes"] + len(text)})
            yield rows(done)
        if path:
            yield rows([(key, path)])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([i for i, _ in done], pa.int64()), pa.array([p for _, p in done], STEPS)],
                                          names=["conv_id", "path"])

    return (turns.where("conv_id is not null")
            .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                    F.col("text").cast("string"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(batches, f"conv_id long, path array<{STEP}>"))


def _fattest(low: Column, high: Column) -> Column:
    """The number in (low, high] that is divisible by the highest power of two."""
    zeros = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, zeros), zeros)


def _prefix(path: str, depth: Column) -> Column:
    """Digest of a path's prefix at a depth; null beyond its end."""
    return F.try_element_at(F.col(path), depth + 1)["digest"]


def _exits(ends: DataFrame, trie: DataFrame, look_ups: int) -> DataFrame:
    """Where paths (end, path) leave the trie: depth ``at`` and the node ``split`` there, if it is within a stretch.

    Paths whose end is a node are left out.
    """
    inner = trie.where("low >= 0")
    handle = F.element_at("steps", _fattest(F.col("low"), F.col("depth")) - F.col("low"))["digest"]
    handles = inner.select(handle.alias("handle"), F.struct("node", "low", "depth").alias("hit"))
    root = F.struct(F.lit(ROOT).alias("node"), F.lit(-1).alias("low"), F.lit(0).alias("depth"))
    length = F.size("path") - 1
    seek = ends.select("end", "path", length.alias("length"), F.lit(0).alias("low"), length.alias("high"), root.alias("last"))
    for _ in range(look_ups):
        seek = seek.withColumn("probe", F.when(F.col("low") < F.col("high"), _fattest(F.col("low"), F.col("high"))))
        missed = F.col("probe").isNotNull() & F.col("hit").isNull()
        seek = seek.join(handles, _prefix("path", F.col("probe")) == F.col("handle"), "left").select(
            "end", "path", "length", F.coalesce("hit.depth", "low").alias("low"),
            F.when(missed, F.col("probe") - 1).otherwise(F.col("high")).alias("high"), F.coalesce("hit", "last").alias("last"))
    # the last node found lies on the path, or the path leaves within its stretch
    on_path = F.coalesce(_prefix("path", F.col("last.depth")) == F.col("last.node"), F.lit(False))
    seek = seek.withColumn("on_path", on_path).where(~F.col("on_path") | (F.col("last.depth") < F.col("length")))
    head = _prefix("path", F.when(F.col("on_path"), F.col("last.depth")).otherwise(F.col("last.low")) + 1)
    stretches = inner.select(F.col("steps")[0]["digest"].alias("head"), F.col("node").alias("split"),
                             F.col("low").alias("above"), "steps")
    common = F.expr("above + size(filter(steps, (s, i) -> s.digest <=> try_element_at(path, above + 2 + i).digest))")
    return seek.join(stretches, head == F.col("head"), "left").select(
        "end", "path", "length", "split", F.when(F.col("split").isNull(), F.col("last.depth")).otherwise(common).alias("at"))


def _split(trie: DataFrame, exits: DataFrame) -> DataFrame:
    """Cut the stretches of the trie at every depth where a path leaves them."""
    cuts = exits.where("split is not null").groupBy("split").agg(F.sort_array(F.collect_set("at")).alias("cuts"))
    stops = F.concat(F.coalesce("cuts", F.array().cast("array<int>")), F.array("depth"))
    cut = (trie.join(cuts, F.col("node") == F.col("split"), "left").withColumn("stops", stops)
           .select("*", F.posexplode("stops").alias("place", "stop")))
    first = F.col("place") == 0
    start = F.when(first, F.col("low")).otherwise(F.try_element_at("stops", F.col("place")))
    cut = cut.withColumn("start", start)
    above = F.try_element_at("steps", F.when(~first, F.col("start") - F.col("low")))
    steps = F.slice("steps", F.col("start") - F.col("low") + 1, F.col("stop") - F.col("start"))
    return cut.select(F.element_at(steps, -1)["digest"].alias("node"),
                      F.when(first, F.col("parent")).otherwise(above["digest"]).alias("parent"),
                      F.col("start").alias("low"), F.col("stop").alias("depth"),
                      F.when(first, F.col("low_bytes")).otherwise(above["bytes"]).alias("low_bytes"), steps.alias("steps"))


def _branch_nodes(at: int, paths: list[list[dict]]) -> Iterator[dict]:
    """Nodes of the compacted trie of paths that share their first step, below the prefix at depth ``at``."""
    following: dict[bytes, set[bytes]] = {path[-1]["digest"]: {b""} for path in paths}
    for path in paths:
        for step, after in zip(path, path[1:]):
            following.setdefault(step["digest"], set()).add(after["digest"])
    ends, built = {path[-1]["digest"] for path in paths}, set()
    for path in paths:
        start = 0
        for stop in range(1, len(path)):
            node = path[stop]["digest"]
            if node in ends or len(following[node]) > 1:
                if node not in built:
                    built.add(node)
                    yield {"node": node, "parent": path[start]["digest"], "low": at + start, "depth": at + stop,
                           "low_bytes": path[start]["bytes"], "steps": path[start + 1:stop + 1]}
                start = stop


def _branches(exits: DataFrame) -> DataFrame:
    """Nodes of new branches: for each place and next turn, of up to ``BATCH`` paths that leave there."""
    schema = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("low", pa.int32()), ("depth", pa.int32()),
                        ("low_bytes", pa.int64()), ("steps", STEPS)])

    def built(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, depth, paths = None, 0, []
        for part in parts:
            nodes = []
            for branch, at, path in zip(*(column.to_pylist() for column in part.columns)):
                if branch != key:
                    nodes += _branch_nodes(depth, paths)
                    key, depth, paths = branch, at, []
                paths.append(path)
            yield pa.RecordBatch.from_pylist(nodes, schema)
        yield pa.RecordBatch.from_pylist(list(_branch_nodes(depth, paths)), schema)

    order = Window.partitionBy("branch").orderBy(F.xxhash64("end"), "end")
    rest = F.slice("path", F.col("at") + 1, F.col("length") - F.col("at") + 1)
    return (exits.where("at < length").select("end", "at", _prefix("path", F.col("at") + 1).alias("branch"), rest.alias("rest"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= BATCH)
            .sortWithinPartitions("branch").select("branch", "at", "rest").mapInArrow(built, NODE_SCHEMA))


def _grown(ends: DataFrame) -> DataFrame:
    """The trie in which every path (end, path) ends at a node."""
    spark = ends.sparkSession
    trie = spark.createDataFrame([(ROOT, None, -1, 0, 0, [(ROOT, 0)])], NODE_SCHEMA)
    longest = ends.agg(F.max(F.size("path") - 1)).first()[0] or 0
    look_ups = 0  # the root alone needs none
    while not (exits := stored(_exits(ends, trie, look_ups), "exits")).isEmpty():
        trie = stored(_split(trie, exits).unionAll(_branches(exits)), "trie")
        ends, look_ups = exits.select("end", "path"), longest.bit_length()
    return trie


def _subtree_totals(trie: DataFrame, ends: DataFrame) -> DataFrame:
    """Sums over every node and all below it; ``first`` is the smallest member and ``n_children`` the node's own."""
    children = trie.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    members = ends.select(F.col("end").alias("node"), "first", "members")
    last_bytes = F.element_at("steps", -1)["bytes"]
    sums = ("n_convs", "n_leaves", "spoken", "written")
    totals = stored(trie.join(members, "node", "left").join(children, "node", "left").select(
        "node", F.col("parent").alias("above"), "first", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("members", F.lit(0)).alias("n_convs"), F.isnull("n_children").cast("long").alias("n_leaves"),
        F.coalesce(F.col("members") * last_bytes, F.lit(0)).alias("spoken"),
        (last_bytes - F.col("low_bytes")).alias("written")), "totals")
    # ``above`` is 1, 2, 4, ... nodes up, and the sums cover as many levels
    while not totals.where("above is not null").isEmpty():
        gained = totals.where("above is not null").groupBy(F.col("above").alias("node")).agg(
            F.min("first").alias("first_below"), *[F.sum(name).alias(f"{name}_below") for name in sums])
        further = totals.where("above is not null").select(F.col("node").alias("above"), F.col("above").alias("further"))
        totals = stored(totals.join(gained, "node", "left").join(further, "above", "left").select(
            "node", F.col("further").alias("above"), F.least("first", "first_below").alias("first"), "n_children",
            *[(F.col(name) + F.coalesce(f"{name}_below", F.lit(0))).alias(name) for name in sums]), "totals")
    return totals.drop("above")


def _digests_of_ends(convs: DataFrame) -> DataFrame:
    """SHA-256 of the ascending conv_ids (end, conv_id) of each end, joined by commas; ids stream through a task."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for part in parts:
            done = []
            for end, conv_id in zip(*(column.to_pylist() for column in part.columns)):
                if end != key:
                    if state is not None:
                        done.append((key, state.hexdigest()))
                    key, state = end, hashlib.sha256(str(conv_id).encode())
                else:
                    state.update(f",{conv_id}".encode())
            yield rows(done)
        if state is not None:
            yield rows([(key, state.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([x for _, x in done], pa.string())],
                                          names=["node", "ends_sha256"])

    return (convs.select("end", "conv_id").repartition("end").sortWithinPartitions("end", "conv_id")
            .mapInArrow(batches, "node binary, ends_sha256 string"))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every different beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A beginning is the first ``depth`` turns with their roles and texts, from none on. ``conv_id`` is its smallest
    conversation and ``parent_conv_id`` that of the beginning one turn shorter, null for none. ``n_convs`` counts the
    conversations that start with it, ``n_children`` the different next turns, ``n_leaves`` the complete longest
    conversations under it, itself included. ``saved_tokens`` are the bytes of text that need not be processed again when
    each beginning under it is processed once. ``ends_sha256`` digests the ids of the conversations that end with it.

    Turns are ordered by turn, null first, then role and text; repeated rows are turns of their own, and a null role or
    text is empty. Rows without conv_id are left out. ``conversations`` (conv_id) may name further ones without any turn.
    No conversation at all gives an empty result. Other columns are ignored. A task holds 24 bytes for each turn of a
    conversation, not its text.
    """
    paths = conversation_paths(turns)
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        start = F.array(F.struct(F.lit(ROOT).alias("digest"), F.lit(0).cast("long").alias("bytes")))
        paths = paths.unionByName(ids.join(turns.select("conv_id"), "conv_id", "left_anti").withColumn("path", start))
    paths = stored(paths.withColumn("end", F.element_at("path", -1)["digest"]), "paths")
    if paths.isEmpty():
        return _no_prefixes(paths)
    # equal conversations take one path
    ends = stored(paths.groupBy("end").agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("members"),
                                           F.any_value("path").alias("path")), "ends")
    trie = _grown(ends.select("end", "path"))
    totals = _subtree_totals(trie, ends)
    above = totals.select(F.col("node").alias("parent"), F.col("first").alias("parent_first"))
    nodes = (trie.join(totals, "node").join(above, "parent", "left").join(_digests_of_ends(paths), "node", "left")
             .select("*", F.posexplode("steps").alias("place", "step")))
    top, last = F.col("place") == 0, F.col("low") + 1 + F.col("place") == F.col("depth")
    before = F.when(top, F.col("low_bytes")).otherwise(F.try_element_at("steps", F.when(~top, F.col("place")))["bytes"])
    saved = F.col("spoken") - F.col("n_convs") * before - (F.col("written") - (before - F.col("low_bytes")))
    return nodes.select(
        F.col("first").alias("conv_id"), (F.col("low") + 1 + F.col("place")).cast("long").alias("depth"),
        F.when(top, F.col("parent_first")).otherwise(F.col("first")).alias("parent_conv_id"), "n_convs",
        F.when(last, F.col("n_children")).otherwise(F.lit(1).cast("long")).alias("n_children"), "n_leaves",
        saved.alias("saved_tokens"),
        F.coalesce(F.when(last, F.col("ends_sha256")), F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def _no_prefixes(paths: DataFrame) -> DataFrame:
    return paths.sparkSession.createDataFrame(
        [], "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
            "saved_tokens long, ends_sha256 string")
