"""A Merkle manifest of a dataset: one root digest, and for each record the proof
that ties it to the root.

Records are the leaves of a tree for each group (a language, a source), in their
order. Every two neighbouring nodes of a level are hashed into one of the next;
a last node without a neighbour is hashed alone. The roots of the groups, in
order of the group, are the leaves of one more tree, whose root stands for the
whole dataset.

* Trees grow some levels at a time, in blocks of neighbouring leaves that never
  depend on the size of a group.
* Proofs are found by pointer jumping. Each node starts with a pointer to its
  parent and its own sibling. Joining the nodes with themselves doubles how far
  each pointer reaches and appends the siblings met on the way, so a tree of
  height h takes about log2(h) joins. Only nodes that later jumps can land on
  stay in the table: each join works on far fewer of them than the one before.

A proof is binary: for each level from leaf to root one byte that tells the side
of the sibling, and the sibling's digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import record_batches, rows
from tessera.operators.ranking import with_position

# Levels that one task builds on a block of leaves.
BLOCK_LEVELS = 10
NO_SIBLING, LEFT, RIGHT = b"\0", b"\1", b"\2"
_STEP_BYTES = 33
# The most groups whose names and digests are sent to every task, some 10 MB.
SENT_GROUPS = 50_000
_TOP = 0  # the tree over the groups; other trees are named by the position of their first leaf, from 1

_NODES = pa.schema([
    ("tree", pa.int64()), ("level", pa.int32()), ("place", pa.int64()), ("size", pa.int64()),
    ("digest", pa.binary()), ("proof", pa.binary()),
])


def record_digest(*fields: Column | str) -> Column:
    """SHA-256, in hexadecimal, of values that can't be mistaken for one another:
    each is written as its number of UTF-8 bytes, a colon and itself, null as ``-``."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def dataset_manifest(
    records: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    group: str = "lang",
    order: Sequence[str] = ("doc_id",),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """(*keep, leaf, subroot, root, proof) for every record.

    ``leaf`` is the digest of ``fields``, ``subroot`` the root of the record's group
    and ``root`` that of the dataset, all in hexadecimal. ``keep`` names columns of
    the records to return. Null is a value like others: null groups form the first
    tree, and null keys come first in theirs. Records that tie in ``order`` are
    ordered by digest, so repeated rows all have their own leaf and the input's
    partitions change nothing. An empty table gives no rows.
    """
    leaves = records.select(
        F.col(group).alias("group"),
        F.struct(*order).alias("key"),
        record_digest(*fields).alias("leaf"),
        F.struct(*keep).alias("kept"),
    )
    leaves = with_position(leaves, [F.col("group"), F.col("key"), F.col("leaf")])
    groups = leaves.groupBy("group").agg(F.min("position").alias("tree"), F.count("*").alias("size"))
    groups = with_position(groups, [F.col("tree")], "rank")
    n_groups, largest = groups.agg(F.count("*"), F.max("size")).first()
    schema = leaves.select("kept.*", "leaf", F.col("leaf").alias("subroot"), F.col("leaf").alias("root"), F.unhex("leaf").alias("proof"))
    if not n_groups:
        return schema

    # Few groups are sent to every task; with many, Spark splits large ones while joining.
    sent = F.broadcast if n_groups <= SENT_GROUPS else lambda df: df
    named = leaves.join(sent(groups.withColumnRenamed("group", "of")), F.col("group").eqNullSafe(F.col("of")))
    start = named.select("tree", (F.col("position") - F.col("tree")).alias("place"), "size", F.unhex("leaf").alias("digest"))
    nodes, subroots = _grow(start, largest)
    subroots = subroots.join(groups.select("tree", "rank"), "tree")
    start = subroots.select(F.lit(_TOP).cast("long").alias("tree"), (F.col("rank") - 1).alias("place"), F.lit(n_groups).alias("size"), "digest")
    top_nodes, roots = _grow(start, n_groups)
    root = roots.select(F.lower(F.hex("digest"))).first()[0]
    height = (largest - 1).bit_length() + (n_groups - 1).bit_length()

    # The top tree's leaves are the groups' roots and go by the names that they have there.
    renamed = top_nodes.filter("level = 0").join(
        subroots.select("tree", "level", (F.col("rank") - 1).alias("place")).withColumnsRenamed({"tree": "t", "level": "l"}), "place"
    )
    links = (
        nodes.unionByName(top_nodes.filter("level > 0"))
        .select("tree", "level", "place", "proof", *_key(F.col("tree"), F.col("level") + 1, F.shiftright("place", 1)))
        .unionByName(
            renamed.select(
                F.col("t").alias("tree"), F.col("l").alias("level"), F.lit(0).cast("long").alias("place"), "proof",
                *_key(F.col("tree"), F.lit(1), F.shiftright("place", 1)),
            )
        )
    )
    own = links.filter(f"level = 0 and tree <> {_TOP}").withColumn("position", F.col("tree") + F.col("place"))
    proofs = leaves.join(own.drop("tree", "level", "place"), "position", "left").withColumn("proof", F.coalesce("proof", F.lit(b"")))
    inner, reach = links.filter(f"level > 0 or tree = {_TOP}").checkpoint(), 1
    while reach < height:
        proofs = _jump(proofs, inner)
        inner = _jump(inner.filter(f"level % {2 * reach} = 0 or tree = {_TOP}"), inner).checkpoint()
        reach *= 2
    subroots = groups.join(subroots.select("tree", F.lower(F.hex("digest")).alias("subroot")), "tree")
    subroots = subroots.select(F.col("group").alias("of"), "subroot")
    return proofs.join(sent(subroots), F.col("group").eqNullSafe(F.col("of"))).select(
        "kept.*", "leaf", "subroot", F.lit(root).alias("root"), "proof"
    )


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """The dataset's root as it follows from a record's digest and its proof."""
    leaf, proof = (F.col(c) if isinstance(c, str) else c for c in (leaf, proof))

    def up(digest: Column, step: Column) -> Column:
        side, sibling = _step(proof, step)
        pair = F.when(side == LEFT, F.concat(sibling, digest)).when(side == RIGHT, F.concat(digest, sibling))
        return F.sha2(F.coalesce(pair, digest), 256)

    return F.aggregate(_steps(proof), leaf, up)


def proof_siblings(proof: Column | str) -> Column:
    """The sibling digests of a proof in hexadecimal, from leaf to root."""
    proof = F.col(proof) if isinstance(proof, str) else proof
    paired = F.filter(_steps(proof), lambda step: _step(proof, step)[0] != NO_SIBLING)
    return F.transform(paired, lambda step: _step(proof, step)[1])


def _steps(proof: Column) -> Column:
    levels = (F.octet_length(proof) / _STEP_BYTES).cast("int")
    return F.slice(F.sequence(F.lit(0), levels), F.lit(1), levels)


def _step(proof: Column, step: Column) -> tuple[Column, Column]:
    start = step * _STEP_BYTES
    return F.substring(proof, start + 1, F.lit(1)), F.lower(F.hex(F.substring(proof, start + 2, F.lit(32))))


def _key(tree: Column, level: Column, place: Column) -> list[Column]:
    return [tree.alias("up_tree"), level.cast("int").alias("up_level"), place.alias("up_place")]


def _jump(nodes: DataFrame, inner: DataFrame) -> DataFrame:
    """Let every pointer reach as far again as the pointer of the node it leads to."""
    up = ["up_tree", "up_level", "up_place"]
    further = inner.select(
        *[F.col(c.removeprefix("up_")).alias(c) for c in up],
        *[F.col(c).alias(f"next_{c}") for c in up],
        F.col("proof").alias("more"),
    )
    return (
        nodes.join(further, up, "left")
        .withColumns({"proof": F.concat("proof", F.coalesce("more", F.lit(b""))), **{c: F.col(f"next_{c}") for c in up}})
        .drop("more", *[f"next_{c}" for c in up])
    )


def _grow(leaves: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """All nodes below the roots, each with its own step of a proof, and the roots."""
    level, nodes, roots = 0, None, None
    while True:
        grown = (
            leaves.withColumn("block", F.shiftright("place", BLOCK_LEVELS))
            .repartition("tree", "block")
            .sortWithinPartitions("tree", "place")
            .mapInArrow(
                lambda batches, level=level: record_batches(_blocks(batches, level), _NODES),
                "tree long, level int, place long, size long, digest binary, proof binary",
            )
            .checkpoint()
        )
        below, done = grown.filter("proof is not null"), grown.filter("proof is null and size = 1")
        nodes = nodes.unionAll(below) if nodes else below
        roots = roots.unionAll(done) if roots else done
        leaves = grown.filter("proof is null and size > 1").select("tree", "place", "size", "digest")
        level += BLOCK_LEVELS
        largest = -(-largest >> BLOCK_LEVELS) if largest > 1 else 1
        if largest <= 1:
            return nodes.select("tree", "level", "place", "proof"), roots.select("tree", "level", "digest")


def _blocks(batches: Iterator[pa.RecordBatch], first_level: int) -> Iterator[tuple]:
    for (tree, _), block in groupby(rows(batches, "tree", "place", "size", "digest"), key=lambda r: (r[0], r[1] >> BLOCK_LEVELS)):
        _, places, sizes, digests = zip(*block, strict=True)
        place, size, level = places[0], sizes[0], first_level
        while size > 1 and level < first_level + BLOCK_LEVELS:
            above = []
            for i in range(0, len(digests), 2):
                pair = digests[i : i + 2]
                steps = [RIGHT + pair[1], LEFT + pair[0]] if len(pair) > 1 else [NO_SIBLING + bytes(32)]
                for side, step in enumerate(steps):
                    yield tree, level, place + i + side, size, None, step
                above.append(hashlib.sha256("".join(d.hex() for d in pair).encode()).digest())
            place, size, level, digests = place >> 1, (size + 1) >> 1, level + 1, above
        yield tree, level, place, size, digests[0], None
