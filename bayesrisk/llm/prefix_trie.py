"""The prefix trie of conversations that branch off from one another.

A branch shares the first turns of a base conversation and goes on with turns of its
own, as edited or regenerated chats do.  Training on branches one by one repeats the
shared turns; the trie shows every distinct beginning once, with what it would save.

Branches are never rebuilt.  A sequence of turns is an element (step product, hash),
and two sequences are put together by combining their elements, so a branch's every
beginning follows from its base's head and its own turns' elements:

* ``prefixes``  one narrow row per branch and depth: the hash of the beginning, that
  of the beginning before, and a reference to the last turn's stored content.
* nodes         rows with the same hash.  They must agree in their last turn's
  reference and in the beginning before, which by induction makes equal hashes equal
  conversations.
* subtrees      each node is represented by its smallest conversation.  What lies
  below a beginning is then a running sum along each conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayesrisk.llm.scratch import Scratch
from bayesrisk.workspace import cut_lineage

_PRIME = (1 << 127) - 1
_STEP = 0x5DEECE66D1CE4E5B9BF58476D1CE4E5B
#: Rows that a task gathers before it hands them on.
_ROWS = 20_000
#: Conversation ids in one piece of a node's list.
_IDS = 10_000

_PREFIX_NAMES = ["conv_id", "depth", "key", "before", "turn", "n_bytes", "ends"]
_PREFIX_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]

#: A sequence of turns: the product of its steps and its hash.
Element = tuple[int, int]
EMPTY: Element = (1, 0)


def element(turn: bytes) -> Element:
    """The sequence of one turn, from its content's digest."""
    return _STEP, int.from_bytes(turn) % _PRIME


def combine(a: Element, b: Element) -> Element:
    """The element of sequence a followed by sequence b."""
    return a[0] * b[0] % _PRIME, (a[1] * b[0] + b[1]) % _PRIME


def _beginnings(head: list[tuple[Element, bytes, int]], own: Iterator[tuple[bytes, int]]) -> Iterator[tuple]:
    """Every beginning of a branch: depth, its hash, that of the one before, last turn's reference and bytes."""
    yield 0, EMPTY[1], EMPTY[1], b"", 0
    depth, before, shared = 0, EMPTY[1], EMPTY
    for shared, turn, n_bytes in head:
        depth += 1
        yield depth, shared[1], before, turn, n_bytes
        before = shared[1]
    suffix = EMPTY
    for turn, n_bytes in own:
        depth, suffix = depth + 1, combine(suffix, element(turn))
        here = combine(shared, suffix)[1]
        yield depth, here, before, turn, n_bytes
        before = here


def _branch(is_base: bool, turns: Iterator[tuple], head: list, longest_head: int) -> Iterator[tuple]:
    """The beginnings of one conversation; a base also leaves its first turns in ``head``."""
    first = next(turns)
    skip = 0 if is_base else first[2]

    def own() -> Iterator[tuple[bytes, int]]:
        at, so_far = 0, EMPTY
        for *_, turn, n_bytes in chain([first], turns):
            if is_base and at < longest_head:
                so_far = combine(so_far, element(turn))
                head.append((so_far, turn, n_bytes))
            if at >= skip:
                yield turn, n_bytes
            at += 1

    return _beginnings([] if is_base else head[:skip], own())


def _prefixes(longest_head: int):
    """Stream families of branches, sorted with the base first, and list all beginnings."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[batch.column(n).to_pylist() for n in ("base_id", "conv_id", "head_turns", "turn", "n_bytes")])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for base, family in groupby(rows(batches), key=lambda r: r[0]):
            head: list[tuple[Element, bytes, int]] = []
            for conv, turns in groupby(family, key=lambda r: r[1]):
                last = None
                for row in _branch(conv == base, turns, head, longest_head):
                    if last:
                        yield conv, *last, False
                    last = row
                yield conv, *last, True

    def batch_of(held: list[tuple]) -> pa.RecordBatch:
        conv, depth, key, before, turn, n_bytes, ends = zip(*held)
        columns = [conv, depth, [k.to_bytes(16) for k in key], [k.to_bytes(16) for k in before], turn, n_bytes, ends]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PREFIX_TYPES)], names=_PREFIX_NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for row in listed(batches):
            held.append(row)
            if len(held) == _ROWS:
                yield batch_of(held)
                held = []
        if held:
            yield batch_of(held)

    return run


def _list_ids(size: int):
    """Turn sorted rows (depth, key, conv_id) into pieces of each node's list, of ``size`` ids at most."""
    names = ("depth", "key", "first", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*[b.column(n).to_pylist() for n in ("depth", "key", "conv_id")]))
        held = []
        for (depth, key), members in groupby(rows, key=lambda r: r[:2]):
            while ids := [str(conv) for *_, conv in islice(members, size)]:
                held.append((depth, key, int(ids[0]), ",".join(ids)))
                if len(held) >= _ROWS:
                    yield _columns(held, names)
                    held = []
        if held:
            yield _columns(held, names)

    return run


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from the sorted pieces of its list, whatever their number."""
    rows = (r for b in batches for r in zip(*[b.column(n).to_pylist() for n in ("depth", "key", "ids")]))
    held = []
    for (depth, key), pieces in groupby(rows, key=lambda r: r[:2]):
        digest = sha256(next(pieces)[2].encode())
        for *_, ids in pieces:
            digest.update(b"," + ids.encode())
        held.append((depth, key, digest.hexdigest()))
        if len(held) >= _ROWS:
            yield _columns(held, ("depth", "key", "ends_sha256"))
            held = []
    if held:
        yield _columns(held, ("depth", "key", "ends_sha256"))


def _columns(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn`` (its order, null first), ``role``, ``text``,
    and per conversation ``base_id`` and ``head_turns``: the conversation is the first
    ``head_turns`` turns of its base (all if it has fewer, none if it is absent), then
    its own turns after as many.  A base has itself as base.  Further columns are
    ignored.

    Returns ``conv_id`` (smallest conversation that begins so), ``depth`` (turns),
    ``parent_conv_id`` (that of the beginning one turn shorter), ``n_convs``,
    ``n_children``, ``n_leaves`` (beginnings below, or this one, that nothing
    continues), ``saved_bytes`` (UTF-8 bytes of text that this beginning and those
    below have more than once) and ``ends_sha256`` (digest of the ascending,
    comma-joined ids of the conversations that end here).  Depth 0 is the root of all.

    A null role or text counts as empty, a null base as the conversation itself, a null
    head as no turns; turns without a conversation are left out.  Turns that share their number, repeated
    rows too, follow each other in the order of their contents.  An empty table has
    no beginnings.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    content = F.concat(F.octet_length(text("role")).cast("string"), F.lit(":"), text("role"), text("text"))
    turns = turns.filter("conv_id IS NOT NULL").withColumn("base_id", F.coalesce("base_id", "conv_id")).withColumn(
        "head_turns", F.coalesce("head_turns", F.lit(0)).cast("long"))
    narrow = turns.select(
        "base_id", "conv_id", "head_turns", F.col("turn").alias("number"), F.octet_length(text("text")).cast("long").alias("n_bytes"),
        F.unhex(F.substring(F.sha2(content.cast("binary"), 256), 1, 32)).alias("turn"))
    longest_head = turns.agg(F.max("head_turns")).first()[0] or 0

    with Scratch(turns.sparkSession, "prefix-trie") as scratch:
        prefixes = scratch.keep(narrow.repartition("base_id").sortWithinPartitions(
            "base_id", F.col("conv_id") != F.col("base_id"), "conv_id", F.asc_nulls_first("number"), "turn").mapInArrow(
            _prefixes(longest_head), "conv_id long, depth long, key binary, before binary, turn binary, n_bytes long, ends boolean"))
        same = F.min(F.xxhash64("turn")) == F.max(F.xxhash64("turn"))
        nodes = scratch.keep(prefixes.groupBy("depth", "key", "before").agg(
            F.when(same, F.min("conv_id")).otherwise(F.raise_error(F.lit("different turns share a hash"))).alias("conv_id"),
            F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"), F.every("ends").alias("leaf")))

        # What each conversation represents from a depth on, summed from its end.
        none = F.lit(0).cast("long")
        steps = prefixes.select("conv_id", "depth", "key", none.alias("saved"), none.alias("leaf"), none.alias("node")).unionByName(nodes.select(
            "conv_id", "depth", F.lit(None).cast("binary").alias("key"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"),
            F.col("leaf").cast("long").alias("leaf"), F.lit(1).cast("long").alias("node")))
        backwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
        below = backwards.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        nothing = F.lit(None).cast("long")
        sums = steps.select("depth", "key", F.sum("saved").over(below).alias("saved_bytes"), F.sum("leaf").over(below).alias("n_leaves"),
                            F.coalesce(F.sum("node").over(backwards.rangeBetween(-1, -1)), none).alias("n_children")).filter("key IS NOT NULL")

        # The root has most children; it is one row and needs no shuffle.
        root = F.broadcast(nodes.filter("depth = 0").select((F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id")))
        above = nodes.filter("depth > 0").select((F.col("depth") + 1).alias("depth"), F.col("key").alias("before"), F.col("conv_id").alias("parent_conv_id"))
        own = ["depth", "key", "conv_id", "n_convs", "parent_conv_id"]
        known = nodes.filter("depth < 2").join(root, "depth", "left").select(own).unionByName(
            nodes.filter("depth > 1").join(above, ["depth", "before"]).select(own))

        ends = prefixes.filter("ends").select("depth", "key", "conv_id").repartitionByRange("depth", "key", "conv_id").sortWithinPartitions(
            "depth", "key", "conv_id").mapInArrow(_list_ids(_IDS), "depth long, key binary, first long, ids string")
        digests = ends.repartition("depth", "key").sortWithinPartitions("depth", "key", "first").mapInArrow(
            _digest_ids, "depth long, key binary, ends_sha256 string")

        whole = sums.select("*", *[nothing.alias(n) for n in own[2:]]).unionByName(known.select(
            "*", none.alias("saved_bytes"), none.alias("n_leaves"), none.alias("n_children"))).groupBy("depth", "key").agg(
            *[F.max(n).alias(n) for n in own[2:]], *[F.sum(n).alias(n) for n in ("n_children", "n_leaves", "saved_bytes")])
        return cut_lineage(whole.join(digests, ["depth", "key"], "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
