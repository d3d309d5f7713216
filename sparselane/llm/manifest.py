"""A Merkle manifest: proof for every document that it belongs to one published root.

The documents of a language, in order of doc_id, are the leaves of a binary
hash tree, and the roots of the languages, in order of their names, are the
leaves of one more. A digest covers the digests of its children as hex text; a
node without a neighbour goes up as the digest of itself.

A tree is cut into superblocks of consecutive leaves. Each is first reduced to
its top node. The few top nodes are proven in the same way, until one block
holds them all. Every superblock then meets the steps that lead from its top
node to the root in one group, which finishes the proofs of its leaves. No
group holds more leaves than a superblock, whatever the share of a language.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparselane.llm.common import stored
from sparselane.numbering import in_order, number_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 12  # 4096 leaves for each superblock
NODES = "tree bigint, place bigint, size bigint, node string"
STEPS = "array<struct<sibling:string,before:boolean>>"
PROOFS = (
    "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
)


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields in a row, each as its length in bytes, a colon and its value, or "-" for null."""
    values = [field.cast("string") for field in fields]
    parts = [F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values]
    return F.sha2(F.concat(*[F.coalesce(part, F.lit("-")) for part in parts]), 256)


def joined_digest(*digests: str | None) -> str:
    return sha256("".join(d for d in digests if d).encode()).hexdigest()


def levels(nodes: list[str], height: int) -> list[list[str]]:
    """`nodes` and the `height` levels above them."""
    out = [nodes]
    for _ in range(height):
        out.append([joined_digest(*out[-1][n : n + 2]) for n in range(0, len(out[-1]), 2)])
    return out


def steps_to_top(tree: list[list[str]], place: int) -> list[tuple[str | None, bool]]:
    """For each level below the top, the sibling on the way up from `place` (None for a lone node), and whether it comes first."""
    steps = []
    for level in tree[:-1]:
        other = place ^ 1
        steps.append((level[other] if other < len(level) else None, other < place))
        place >>= 1
    return steps


def folded(node: str, steps: list[tuple[str | None, bool]]) -> str:
    """The root that follows from a node and its siblings."""
    for sibling, before in steps:
        node = joined_digest(sibling, node) if before else joined_digest(node, sibling)
    return node


def _block_tree(nodes: pd.DataFrame, levels_per_block: int) -> tuple[pd.DataFrame, list[list[str]]]:
    nodes = nodes.sort_values("place")
    height = min((int(nodes["size"].iloc[0]) - 1).bit_length(), levels_per_block)
    return nodes, levels(nodes["node"].tolist(), height)


def _outer_steps(outer: pd.DataFrame) -> list[tuple[str | None, bool]]:
    return [(step["sibling"], bool(step["before"])) for step in outer["steps"].iloc[0]]


def _block(levels_per_block: int) -> Column:
    return F.shiftright("place", levels_per_block)


def _outer(nodes: DataFrame, levels_per_block: int) -> DataFrame:
    """(tree, place, steps, root) for the top node of every superblock; `place` is the superblock's number."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block, tree = _block_tree(block, levels_per_block)
        place, size = (int(block[name].iloc[0]) for name in ("place", "size"))
        blocks = ((size - 1) >> levels_per_block) + 1
        row = (block["tree"].iloc[0], place >> levels_per_block, blocks, tree[-1][0])
        return pd.DataFrame([row], columns=["tree", "place", "size", "node"])

    named = nodes.select("tree", "place", "size", "node")
    tops = stored(named.groupBy("tree", _block(levels_per_block)).applyInPandas(top, NODES), "superblocks")
    if tops.where("size > 1").isEmpty():
        return tops.select("tree", "place", F.array().cast(STEPS).alias("steps"), F.col("node").alias("root"))
    return _proven(tops, levels_per_block)


def _proven(nodes: DataFrame, levels_per_block: int) -> DataFrame:
    """(tree, place, steps, root) for every one of the `nodes` (tree, place, size, node)."""

    def join(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, tree = _block_tree(block, levels_per_block)
        above = _outer_steps(outer)
        first = int(block["place"].iloc[0])
        steps = [
            [{"sibling": s, "before": b} for s, b in steps_to_top(tree, place - first) + above] for place in block["place"]
        ]
        return pd.DataFrame(
            {"tree": block["tree"], "place": block["place"], "steps": steps, "root": outer["root"].iloc[0]}
        )

    outer = _outer(nodes, levels_per_block)
    blocks = nodes.groupBy("tree", _block(levels_per_block)).cogroup(outer.groupBy("tree", "place"))
    return stored(blocks.applyInPandas(join, f"tree bigint, place bigint, steps {STEPS}, root string"), "proven-nodes")


def manifest(
    documents: DataFrame, received: dict[str, str] | None = None, levels_per_block: int = BLOCK_LEVELS
) -> DataFrame:
    """The leaf, the roots and the proof of every row of `documents` (doc_id, source, lang, n_chars, text).

    `received` names, for some of these columns, another column that holds the
    value as it came back from a copy of the dataset. The row's proof is then
    folded with the digest of the received values, and `verified` tells whether
    that still leads to the root.

    Returns doc_id, leaf, subroot (of the row's language), root, proof_sha256
    (over the siblings on the way up), folded_root and verified. Null ids and
    languages come first. Rows with one doc_id are ordered by their digest, and
    equal rows are leaves of their own. An empty table gives an empty result.
    """
    original = leaf_digest([F.col(name) for name in FIELDS])
    copies = [F.col((received or {}).get(name, name)) for name in FIELDS]
    changed = F.lit(False)
    for name, copy in (received or {}).items():
        changed |= ~F.col(name).eqNullSafe(F.col(copy))
    leaves = stored(
        documents.select("lang", "doc_id", original.alias("node"), F.when(changed, leaf_digest(copies)).alias("copy")),
        "leaves",
    )
    rows = number_rows(in_order(leaves, "lang", "doc_id", "node"), "row")
    trees = stored(
        rows.groupBy("lang").agg(F.min("row").alias("tree"), F.count(F.lit(1)).alias("size")), "trees"
    )
    nodes = rows.join(trees, rows["lang"].eqNullSafe(trees["lang"])).select(
        "tree", (F.col("row") - F.col("tree")).alias("place"), "size", "node",
        F.col("doc_id").cast("string").alias("doc_id"),  # pandas would turn ids beside nulls into floats
        F.coalesce("copy", "node").alias("copy"),
    )
    inner = stored(_outer(nodes, levels_per_block), "outer-nodes")
    subroots = inner.where("place = 0").select("tree", F.col("root").alias("node"))
    numbered = number_rows(in_order(subroots, "tree"), "place").withColumnRenamed("tree", "member")
    ranked = numbered.select("member", F.lit(0).cast("bigint").alias("tree"), "place", F.lit(trees.count()).alias("size"), "node")
    upper = _proven(ranked, levels_per_block).select("place", F.col("steps").alias("upper"), F.col("root").alias("top"))
    upper = upper.join(numbered, "place").select(F.col("member").alias("tree"), "upper", "top")
    outer = inner.join(upper, "tree").select(
        "tree", "place", F.concat("steps", "upper").alias("steps"), F.col("root").alias("subroot"), F.col("top").alias("root")
    )

    def finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, tree = _block_tree(block, levels_per_block)
        above = _outer_steps(outer)
        subroot, root = outer["subroot"].iloc[0], outer["root"].iloc[0]
        rows = []
        for at, (doc_id, leaf, copy) in enumerate(zip(block["doc_id"], block["node"], block["copy"])):
            steps = steps_to_top(tree, at) + above
            end = folded(copy, steps)
            rows.append((doc_id, leaf, subroot, root, joined_digest(*[s for s, _ in steps]), end, end == root))
        return pd.DataFrame(rows, columns=[field.split()[0] for field in PROOFS.split(", ")])

    blocks = nodes.groupBy("tree", _block(levels_per_block)).cogroup(outer.groupBy("tree", "place"))
    return blocks.applyInPandas(finish, PROOFS).withColumn("doc_id", F.col("doc_id").cast("bigint"))
