"""A Merkle manifest of a dataset: one digest for all documents, and a proof for each of them.

The documents of a group form a tree, and the roots of the groups form another
one above them. A node's digest is the SHA-256 of its up to eight children's
digests, as hexadecimal text. Trees of any size are worked through in blocks of
512 neighbours, three levels at a time.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.batches import prepare_workers
from vigia.operators.relational import group_row_number
from vigia.runtime import fresh_dir, write_table

CHILDREN = 8
BLOCK_LEVELS = 3
BLOCK = CHILDREN ** BLOCK_LEVELS
_STEPS = "array<struct<before: binary, after: binary>>"


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its number of UTF-8 bytes, a colon and the value, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


class Parent:
    """An inner node that keeps a copy of its hash state before each child.

    With them the node's digest for another child is found from the matching
    state: only that child and those right of it are hashed.
    """

    def __init__(self, children: list[bytes]):
        self._children, self._before, state = children, [], sha256()
        for child in children:
            self._before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def replaced(self, slot: int, child: bytes) -> bytes:
        """The digest that the node has with ``child`` in ``slot``."""
        state = self._before[slot].copy()
        state.update(child + b"".join(self._children[slot + 1:]))
        return state.hexdigest().encode()

    def around(self, slot: int) -> tuple[bytes, bytes]:
        """The digests of the children left and right of ``slot``."""
        return b"".join(self._children[:slot]), b"".join(self._children[slot + 1:])


def raised(digests: list[bytes], levels: int) -> tuple[list[list[Parent]], bytes]:
    """The parents over neighbouring nodes, level by level, and the digest at the top."""
    found = []
    for _ in range(levels):
        found.append([Parent(digests[i:i + CHILDREN]) for i in range(0, len(digests), CHILDREN)])
        digests = [p.digest for p in found[-1]]
    return found, digests[0]


def _in_order(nodes: pd.DataFrame) -> tuple[list[bytes], int]:
    nodes.sort_values("at", inplace=True, ignore_index=True)
    return [d.encode() for d in nodes["digest"]], min(int(nodes["height"].iloc[0]), BLOCK_LEVELS)


def _top(nodes: pd.DataFrame) -> pd.DataFrame:
    digests, levels = _in_order(nodes)
    row = nodes.iloc[0]
    return pd.DataFrame({"tree": [row["tree"]], "at": [row["at"] // BLOCK], "height": [row["height"] - levels],
                         "digest": [raised(digests, levels)[1].decode()]})


def _steps_to_root(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """For each node, the siblings that stand around its ancestors and itself, up to the root of the whole tree."""
    digests, levels = _in_order(nodes)
    parents, _ = raised(digests, levels)
    upper = [(s["before"], s["after"]) for s in above["steps"].iloc[0]]
    steps = [[level[i // CHILDREN ** (k + 1)].around(i // CHILDREN ** k % CHILDREN) for k, level in enumerate(parents)] + upper
             for i in range(len(digests))]
    return pd.DataFrame({"tree": nodes["tree"], "at": nodes["at"],
                         "steps": [[{"before": a, "after": b} for a, b in s] for s in steps]})


def _fold(leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Proof digest of each leaf, and the root that its ``found`` digest leads to."""
    digests, levels = _in_order(leaves)
    parents, _ = raised(digests, levels)
    upper = []
    for s in above["steps"].iloc[0]:
        state = sha256(s["before"])
        upper.append((state, s["after"]))
    above_proof = b"".join(s["before"] + s["after"] for s in above["steps"].iloc[0])
    proofs, roots = [], []
    for i, digest in enumerate(leaves["found"]):
        digest, proof = digest.encode(), sha256()
        for level in parents:
            parent, slot = level[i // CHILDREN], i % CHILDREN
            digest = parent.replaced(slot, digest)
            for side in parent.around(slot):
                proof.update(side)
            i //= CHILDREN
        for before, after in upper:
            state = before.copy()
            state.update(digest + after)
            digest = state.hexdigest().encode()
        proof.update(above_proof)
        proofs.append(proof.hexdigest())
        roots.append(digest.decode())
    return leaves[["tree", "id", "digest"]].assign(proof=proofs, folded_root=roots)


def _height(n: Column) -> Column:
    """Levels above ``n`` nodes until one is left."""
    return F.when(n > 1, F.ceil(F.length(F.bin(n - 1)) / 3)).otherwise(0).cast("int")


def _blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))


def prove_rows(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """The manifest entry of every row of ``leaves``, and where its present content leads.

    ``leaves`` has the columns ``leaf``, the digest recorded for a row, and
    ``found``, the digest of what the row holds now. Rows of one ``group`` form
    a tree in ascending ``order`` (ties by digest; null groups come first).
    Returns ``order``, ``leaf``, ``subroot`` (the group's root), ``root``,
    ``proof`` (digest of all siblings on the way to the root) and
    ``folded_root``, which equals ``root`` only where a row is unchanged.
    """
    spark = leaves.sparkSession
    prepare_workers(spark)
    rows = leaves.select(F.col(group).alias("g"), F.col(order).alias("id"), F.col("leaf").alias("digest"), "found")
    rows = group_row_number(rows, ["g"], [F.col("id").asc_nulls_first(), F.col("digest"), F.col("found")], "n")
    rows = write_table(rows, fresh_dir(spark, "leaves"))
    groups = rows.groupBy("g").agg(F.max("n").alias("size")).withColumn("all", F.lit(0))
    groups = group_row_number(groups, ["all"], [F.col("g").asc_nulls_first()], "tree")
    groups = write_table(groups.select("g", "tree", _height(F.col("size")).alias("height")), fresh_dir(spark, "groups"))
    rows = rows.join(groups.withColumnRenamed("g", "h"), F.col("g").eqNullSafe(F.col("h"))).select(
        "tree", (F.col("n") - 1).cast("long").alias("at"), "height", "digest", F.col("id").cast("string").alias("id"), "found")
    levels = [write_table(rows, fresh_dir(spark, "leaves"))]
    shape = "tree int, at long, height int, digest string"

    def climb() -> DataFrame:
        while True:
            nodes = write_table(_blocks(levels[-1].select("tree", "at", "height", "digest")).applyInPandas(_top, shape),
                                fresh_dir(spark, "nodes"))
            if not nodes.where("at > 0 or height > 0").limit(1).count():
                return nodes
            levels.append(nodes)

    subroots = climb()
    own = len(levels)
    n = subroots.count()
    levels.append(subroots.select(F.lit(0).alias("tree"), (F.col("tree") - 1).cast("long").alias("at"),
                                  _height(F.lit(n)).alias("height"), "digest"))
    root = climb()
    steps = root.select("tree", "at", F.array().cast(_STEPS).alias("steps"))
    for k in range(len(levels) - 1, 0, -1):
        steps = _blocks(levels[k]).cogroup(steps.groupBy("tree", "at")).applyInPandas(
            _steps_to_root, f"tree int, at long, steps {_STEPS}")
        if k == own:
            steps = steps.select((F.col("at") + 1).cast("int").alias("tree"), F.lit(0).cast("long").alias("at"), "steps")
        steps = write_table(steps, fresh_dir(spark, "steps"))
    proved = _blocks(levels[0]).cogroup(steps.groupBy("tree", "at")).applyInPandas(
        _fold, "tree int, id string, digest string, proof string, folded_root string")
    top = root.first()
    return proved.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        F.col("id").cast(leaves.schema[order].dataType).alias(order), F.col("digest").alias("leaf"), "subroot",
        F.lit(top and top.digest).cast("string").alias("root"), "proof", "folded_root")
