"""Conversations as a prefix trie: which openings they share, how often, and what encoding each shared turn once would save.

A node stands for each distinct sequence of first turns; the root is the empty one. Turns are known by a digest of role and
text, and a prefix by a running combination of its turns' digests.

Conversations are first grouped by blocks of BLOCK turns. A block that everybody with the same earlier turns goes through alike gives
its nodes at once. Only where siblings diverge are the nodes inside a block found turn by turn. A node is named by its smallest
member and its depth, so later steps join on names that no two nodes share, however many conversations begin alike.

Turns are ordered by number, null first; equal numbers by a digest of role and text. Null roles and texts are empty. Repeated rows
are repeated turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.joins import join_groups
from tidewatch.session import materialize

BLOCK = 8
#: Width of the ranges of ids that are joined into one text before they are hashed.
IDS = 8192

PREFIX = ["depth", "one", "two"]  # length of a prefix, and its 128-bit digest in two numbers


def _block(depth: str) -> Column:
    return F.floor((F.col(depth) - 1) / BLOCK)


def _blocks(turns: DataFrame) -> DataFrame:
    """conv_id, block and its turns in order: prefix up to the turn, the one before it, bytes of text, and whether the conversation ends."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", F.octet_length(text).cast("long").alias("size"),
                        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"))
    order = Window.partitionBy("conv_id").orderBy("turn", "digest")
    rows = rows.select("conv_id", "size", "digest", F.row_number().over(order).cast("long").alias("depth"),
                       F.lead(F.lit(0), 1, 1).over(order).alias("ends"))
    own = rows.withColumns({"a": F.xxhash64("depth", "digest"), "b": F.xxhash64("digest", "depth")})
    far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    paths = own.withColumns({"one": F.bit_xor("a").over(far), "two": F.bit_xor("b").over(far)})
    turn = F.struct(*PREFIX, F.col("one").bitwiseXOR(F.col("a")).alias("up_one"), F.col("two").bitwiseXOR(F.col("b")).alias("up_two"), "size")
    grouped = paths.groupBy("conv_id", _block("depth").alias("block")).agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.max("ends").alias("ends"))
    return grouped.withColumns({c: F.element_at("turns", -1)[c] for c in PREFIX})


def _merge(rows: DataFrame, sums: list[str]) -> DataFrame:
    """Rows of one prefix made one, with the smallest member. Only rows of blocks where siblings diverge have to meet."""
    others = [c for c in rows.columns if c not in (*PREFIX, *sums, "member", "alike")]
    met = rows.where("not alike").groupBy(*PREFIX).agg(F.min("member").alias("member"), *[F.sum(c).alias(c) for c in sums], *[F.first(c).alias(c) for c in others])
    return rows.where("alike").select(met.columns).unionByName(met)


def _nodes(variants: DataFrame) -> DataFrame:
    """All nodes but the root, from the distinct blocks."""
    turn = variants.select("member", "alike", "n_convs", F.col("ends").alias("last_ends"), F.col("depth").alias("last"), F.explode("turns").alias("t"))
    rows = turn.select("member", "alike", "n_convs", F.when(F.col("t.depth") == F.col("last"), F.col("last_ends")).otherwise(0).alias("n_ends"), "t.*")
    return _merge(rows, ["n_convs", "n_ends"])


def _subtrees(blocks: DataFrame, variants: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node: member, depth, n_leaves and saved_tokens of its subtree.

    A node counts for its smallest member, which passes through all nodes above. So a subtree's sum is taken over conversations: first
    what lies in later blocks, then what lies in the same block.
    """
    own = F.struct("depth", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    counted = nodes.groupBy("member", _block("depth").alias("block")).agg(F.collect_list(own).alias("own"))  # at most BLOCK
    total = lambda field, first: F.aggregate(F.filter("own", lambda o: o["depth"] >= first), F.lit(0).cast("long"), lambda s, o: s + o[field])
    later = Window.partitionBy("conv_id").orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sums = counted.select(F.col("member").alias("conv_id"), "block", total("leaves", 0).alias("leaves"), total("saved", 0).alias("saved"))
    below = blocks.select("conv_id", "block", *PREFIX).join(sums, ["conv_id", "block"], "left") \
        .select(*PREFIX, F.sum("leaves").over(later).alias("leaves"), F.sum("saved").over(later).alias("saved")).where("leaves is not null") \
        .groupBy(*PREFIX).agg(F.sum("leaves").alias("leaves_below"), F.sum("saved").alias("saved_below"))
    rows = variants.join(below, PREFIX, "left").drop(*PREFIX).join(counted, ["member", "block"], "left") \
        .withColumn("own", F.coalesce("own", F.array().cast(counted.schema["own"].dataType)))
    turn = rows.select("*", F.explode("turns").alias("t"))
    sums = turn.select("member", "alike", *[F.col(f"t.{c}") for c in PREFIX],
                       (F.coalesce("leaves_below", F.lit(0)) + total("leaves", F.col("t.depth"))).alias("n_leaves"),
                       (F.coalesce("saved_below", F.lit(0)) + total("saved", F.col("t.depth"))).alias("saved_tokens"))
    return _merge(sums, ["n_leaves", "saved_tokens"]).select("member", "depth", "n_leaves", "saved_tokens")


def _digests(endings: DataFrame) -> DataFrame:
    """PREFIX and ends_sha256 for ``endings`` (PREFIX, conv_id): SHA-256 of the ids that end there, ascending, joined by commas.

    Ids are joined by ranges first. The texts of one prefix then stream through one digest, so no list of ids is ever held whole.
    """
    ranges = endings.groupBy(*PREFIX, F.floor(F.col("conv_id") / IDS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = ranges.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "range")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[c].to_pylist() for c in (*PREFIX, "ids"))):
                if key == prefix:
                    state.update(b"," + ids.encode())
                    continue
                if prefix:
                    done.append((*prefix, state.hexdigest()))
                prefix, state = key, hashlib.sha256(ids.encode())
            yield rows(done)
        if prefix:
            yield rows([(*prefix, state.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 3 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], k) for i, k in enumerate(kinds)], names=[*PREFIX, "ends_sha256"])

    return ordered.mapInArrow(digest, T.StructType.fromDDL("depth long, one long, two long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text); no rows without conversations.

    ``conversations`` names all conversations (conv_id) if some have no turns. Columns: conv_id, the smallest member; depth;
    parent_conv_id, null for the root; n_convs, the members; n_children; n_leaves, childless nodes in the subtree; saved_tokens, over the
    subtree, the bytes of each node's last text for every member but one; ends_sha256, a digest of the ids that end at the node.
    """
    turns = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    blocks = materialize(_blocks(turns))
    everyone = (blocks if conversations is None else conversations).select(F.col("conv_id").cast("long")).distinct()
    variants = blocks.groupBy("block", *PREFIX).agg(F.count("*").alias("n_convs"), F.sum("ends").cast("long").alias("ends"),
                                                    F.min("conv_id").alias("member"), F.first("turns").alias("turns"))
    before = Window.partitionBy("member").orderBy("block")
    alike = (F.lag("block").over(before) == F.col("block") - 1) & (F.lag("n_convs").over(before) == F.col("n_convs"))
    variants = materialize(variants.withColumn("alike", F.coalesce(alike, F.lit(False))))
    nodes = materialize(_nodes(variants))

    idle = everyone.join(blocks.select("conv_id"), "conv_id", "left_anti")
    zero = F.lit(0).cast("long")
    endings = blocks.where("ends = 1").select(*PREFIX, "conv_id").unionByName(idle.select(*[zero.alias(c) for c in PREFIX], "conv_id"))
    up = [(F.col("depth") - 1).alias("depth"), F.col("up_one").alias("one"), F.col("up_two").alias("two")]
    children = nodes.select(*up).groupBy(*PREFIX).agg(F.count("*").alias("n_children"))
    sums = _subtrees(blocks, variants, nodes)
    top = sums.where("depth = 1").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    root = everyone.agg(F.min("conv_id").alias("member"), F.count("*").alias("n_convs")).where("n_convs > 0").crossJoin(top)  # one row each
    root = root.select(*[zero.alias(c) for c in PREFIX], "member", "n_convs", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", zero).alias("saved_tokens"))

    inner = nodes.select(*PREFIX, "up_one", "up_two", "member", "n_convs").join(sums, ["member", "depth"])
    known = inner.unionByName(root, allowMissingColumns=True).join(children, PREFIX, "left").join(_digests(endings), PREFIX, "left")
    known = materialize(known.withColumn("n_children", F.coalesce("n_children", zero)))
    parents = known.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("one").alias("up_one"), F.col("two").alias("up_two"),
                                                   F.col("member").alias("parent_conv_id"), "n_children")
    parents = parents.withColumnRenamed("n_children", "size")
    below = join_groups(known.where("depth > 0"), parents, ["depth", "up_one", "up_two"], "size", known.count())
    columns = [F.col("member").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")]
    return below.unionByName(known.where("depth = 0"), allowMissingColumns=True).select(*columns)
