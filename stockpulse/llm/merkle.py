"""A Merkle manifest of a dataset, with a proof for every row.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of one more tree. Every node is
labelled with the interval of leaf ranks that it covers, ``[lo, hi)``. A node's parent is the one node of the next
level whose interval contains the node's own; nodes and parents are matched within buckets of equal rank ranges. What
the parent covers outside the node's interval are the node's siblings, which is all that a proof needs.

No task gathers more than one run of ``fanout`` nodes at a time, however many rows a group has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import ranked, stored

FANOUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_PATH = "cast(array() as array<struct<before:string,after:string>>)"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, and ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def run(width: int) -> Column:
    """The bucket of a node among the runs of ``width`` leaf ranks."""
    return F.floor(F.col("lo") / F.lit(width)).alias("run")


def levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The nodes of every level from the leaves up: grp, size, lo, hi, digest and, above the leaves, children.

    A group with ``size`` leaves ends at the level where one node covers them all.
    """
    out, width = [leaves], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        below, width = out[-1], width * fanout
        runs = below.where(F.col("size") > width // fanout).groupBy("grp", "size", run(width)).agg(
            F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))
        out.append(stored(runs.select(
            "grp", "size", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children"), "nodes"))
    return out


def roots(tree: list[DataFrame]) -> DataFrame:
    """The node of each group that covers all its leaves: grp, size and digest."""
    tops = [nodes.where("lo = 0 and hi = size").select("grp", "size", "digest") for nodes in tree]
    return reduce(DataFrame.unionByName, tops)


def with_paths(tree: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """The leaves with ``path``, the siblings before and after on each level up to the last root, and ``roots``.

    ``above`` has a row per group: grp, size, the path of its root in the tree above, and the roots passed on the way.
    """
    upper = None
    for level in range(len(tree) - 1, -1, -1):
        width = fanout ** (level + 1)
        tops = above.where((F.col("size") <= fanout ** level) & (F.col("size") > fanout ** level // fanout)).select(
            "grp", F.lit(0).cast("long").alias("run"), F.lit(0).cast("long").alias("from"), F.col("size").alias("to"),
            F.lit(None).cast("array<struct<lo:bigint,hi:bigint,digest:string>>").alias("family"), "path", "roots")
        parents = tops if upper is None else tops.unionByName(upper.select(
            "grp", run(width), F.col("lo").alias("from"), F.col("hi").alias("to"), F.col("children").alias("family"),
            "path", "roots"))
        inside = (F.col("from") <= F.col("lo")) & (F.col("hi") <= F.col("to"))
        before = F.array_join(F.filter("family", lambda s: s["hi"] <= F.col("lo"))["digest"], "")
        after = F.array_join(F.filter("family", lambda s: s["lo"] >= F.col("hi"))["digest"], "")
        path = F.when(F.col("family").isNull(), F.col("path")).otherwise(
            F.concat(F.array(F.struct(before.alias("before"), after.alias("after"))), F.col("path")))
        nodes = tree[level]
        upper = (nodes.withColumn("run", run(width)).join(parents, ["grp", "run"]).where(inside)
                 .select(*nodes.columns, path.alias("path"), "roots"))
        upper = stored(upper, "paths") if level else upper
    return upper


def manifest(leaves: DataFrame, group_col: str, order_col: str, fanout: int = FANOUT) -> DataFrame:
    """Every leaf with its proof: the given columns, ``path`` and ``roots``.

    ``leaves`` has a text column ``digest`` and any others; it is read twice, so pass a stored table. Leaves of a group go by ``order_col`` (nulls first), then by
    digest, so equal rows get equal proofs; groups go by name, null first. On each level every ``fanout`` consecutive
    nodes become one, the last run may be shorter, until one is left. ``path`` lists for each level the digests
    before and after the node within its run; ``roots`` holds the group's root and the root of all groups. An empty
    table has no leaves and no root.
    """
    kept = leaves.select(F.struct(*leaves.columns).alias("row"), "digest", F.col(order_col).alias("key"),
                         F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("grp"))

    def labelled(df: DataFrame) -> DataFrame:
        return df.withColumns({"lo": F.col("rank"), "hi": F.col("rank") + 1}).drop("rank")

    groups = levels(labelled(ranked(kept, ["grp"], ["key", "digest"], "leaves")), fanout)
    subroots = roots(groups).select(F.lit("").alias("grp"), F.col("grp").alias("member"), F.col("size").alias("leaves"), "digest")
    top = levels(labelled(ranked(subroots, ["grp"], ["member"], "subroots")), fanout)
    summit = roots(top).select("grp", "size", F.expr(NO_PATH).alias("path"), F.array("digest").alias("roots"))
    above = stored(with_paths(top, summit, fanout).select(
        F.col("member").alias("grp"), F.col("leaves").alias("size"), "path",
        F.concat(F.array("digest"), F.col("roots")).alias("roots")), "group-paths")
    return with_paths(groups, above, fanout).select("row.*", "path", "roots")


def folded(leaf: Column) -> Column:
    """The root that a leaf's digest and its ``path`` lead to."""
    return F.aggregate("path", leaf, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))


def merkle_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's leaf, roots and proof, and whether the text at hand still leads to the root.

    To show that a change is found, a fifth of the documents (by the CRC of their id) is checked with A-Z in lower
    case; a document without such letters stays the same and is verified. Rows without an id are checked as they are.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    others = [F.col(c) for c in COLUMNS[:-1]]
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = stored(docs.select("doc_id", "source", row_digest(*others, F.col("text")).alias("digest"), F.when(
        changed, row_digest(*others, F.translate("text", UPPER, LOWER))).alias("changed")), "digests")
    proof = F.sha2(F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), ""), 256)
    found = manifest(leaves, "source", "doc_id").select(
        "doc_id", F.col("digest").alias("leaf"), F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"),
        proof.alias("proof_sha256"), folded(F.coalesce("changed", "digest")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
