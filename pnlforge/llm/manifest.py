"""A signed-off list of documents: a Merkle tree whose root vouches for every row.

A document's leaf is a digest of its columns.  Per language, leaves stand in
the order of their ids, and every ``FANOUT`` neighbours are hashed into a node
until one is left, the language's own root.  These roots are hashed in the same
way into the root of the whole corpus.

The tree is stored by content: records of a digest and the digests it was made
of.  To prove that a document belongs to the corpus, its request descends from
the root by the digits of its rank, and collects the digests beside its way.
Requests that share digits travel together, so there is one row per node, not
per document, until the last level.  Reversed, the collected segments lead from
the leaf to the root; hashed onto the leaf of a received copy, they give the root
only if the copy is unchanged.

Null columns have a code of their own, so null and empty texts differ.  Null ids
come first; rows that repeat an id are ordered by their digests.  Fully repeated
rows have equal digests but a place and a proof each.  Columns other than
``FIELDS`` are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlforge.llm.ordering import SUM, in_order, running
from pnlforge.llm.tables import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8


class Tree(NamedTuple):
    """``records[h - 1]``: digest and children of the nodes of height ``h``.
    ``tops``: family, digest and height of each family's root."""
    records: list[DataFrame]
    tops: DataFrame


def joined_digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(**replaced: Column) -> Column:
    """Digest of a document's ``FIELDS``, some of them replaced by other columns."""
    def code(name: str) -> Column:
        value = replaced.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return joined_digest(*map(code, FIELDS))


def ranked(rows: DataFrame, family: list[str], *order: str) -> DataFrame:
    """Adds ``at``, the rank from 0 within a family, and ``width``, the family's size."""
    return stored(running(in_order(rows, *family, *order), family, SUM, at=F.lit(1).cast("long"))
                  .withColumn("at", F.col("at") - 1).withColumnRenamed("at_all", "width").drop("place"), "ranked")


def grow(leaves: DataFrame) -> Tree:
    """Hash ranked leaves (family, at, width, digest) upwards until each family has one node."""
    nodes, records, tops = leaves.select("family", "at", "width", "digest"), [], []
    widest = leaves.agg(F.max("width")).first()[0] or 0
    while True:
        tops.append(nodes.where("width = 1").select("family", "digest", F.lit(len(records)).alias("height")))
        if records and widest <= 1:
            break
        runs = nodes.where("width > 1").groupBy("family", F.expr(f"at div {FANOUT}").alias("at")).agg(
            F.sort_array(F.collect_list(F.struct("at", "digest")))["digest"].alias("children"),
            F.ceil(F.max("width") / FANOUT).alias("width"))
        nodes = stored(runs.withColumn("digest", joined_digest(F.array_join("children", ""))), "tree-level")
        records.append(nodes.select("digest", "children").distinct())
        widest = -(-widest // FANOUT)
    whole = tops[0]
    for level in tops[1:]:
        whole = whole.unionByName(level)
    return Tree(records, stored(whole, "family-roots"))


def chosen(children: Column, digit: Column) -> Column:
    """The digests before and after the child that a digit selects."""
    return F.struct(F.array_join(F.slice(children, F.lit(1), digit), "").alias("before"),
                    F.array_join(F.slice(children, digit + 2, F.lit(FANOUT)), "").alias("after"))


def descend(records: list[DataFrame], requests: DataFrame, floor: int) -> DataFrame:
    """Lead requests (family, at, digest, height, way) down to nodes of height ``floor`` or less.

    Each step looks a node's children up by its digest and sends a request on to
    every child, with the other children's digests added to its ``way``.
    """
    for height in range(len(records), floor, -1):
        met = requests.where(F.col("height") == height).join(records[height - 1], "digest")
        digit = F.col("digit")
        below = met.select("family", "at", "height", "way", "children", F.posexplode("children").alias("digit", "child")).select(
            "family", (F.col("at") * FANOUT + digit).alias("at"), F.col("child").alias("digest"), (F.col("height") - 1).alias("height"),
            F.concat("way", F.array(chosen(F.col("children"), digit))).alias("way"))
        requests = stored(requests.where(F.col("height") < height).unionByName(below), "requests")
    return requests


def inclusion_proofs(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Each document's leaf, subroot and root, its proof, and what the proof makes of the ``received`` text.

    ``received`` is the text of the copy to check; by default the document's own.
    Columns: doc_id, leaf, subroot, root, proof_sha256 (digest of the proof's
    digests from leaf to root), folded_root and verified.
    """
    lang = F.coalesce(F.concat(F.lit("+"), F.col("lang").cast("string")), F.lit(""))  # null comes first
    received = F.col("text") if received is None else received
    leaves = ranked(stored(docs.select("doc_id", lang.alias("family"), leaf_digest().alias("digest"),
                                       leaf_digest(text=received).alias("received")), "leaves"), ["family"], "doc_id", "digest")
    by_lang = grow(leaves)
    subroots = ranked(by_lang.tops.withColumn("lang", F.col("family")).withColumn("family", F.lit("")), ["family"], "lang")
    trunk = grow(subroots)
    way = F.array().cast("array<struct<before: string, after: string>>")
    top = trunk.tops.select("family", F.lit(0).cast("long").alias("at"), "digest", "height", way.alias("way"))
    root = trunk.tops.select("digest").first()  # one row, or none for an empty corpus
    subroots = stored(subroots.join(descend(trunk.records, top, 0).select("at", "way"), "at")
                      .select(F.col("lang").alias("family"), F.lit(0).cast("long").alias("at"), "digest", "height", "way"), "subroots")
    # A lone leaf is its family's root: it has no record, and no neighbours to add.
    runs = (descend(by_lang.records, subroots, 1).join(by_lang.records[0], "digest", "left")
            .select("family", F.col("at").alias("run"), "way", "children"))
    digit = F.expr(f"cast(at % {FANOUT} as int)")
    ascent = F.reverse(F.when(F.col("children").isNull(), F.col("way"))
                       .otherwise(F.concat("way", F.array(chosen(F.col("children"), digit)))))
    proved = leaves.withColumn("run", F.expr(f"at div {FANOUT}")).join(runs, ["family", "run"]).withColumn("ascent", ascent)
    folded = F.aggregate("ascent", F.col("received"), lambda node, step: joined_digest(step["before"], node, step["after"]))
    segments = F.array_join(F.transform("ascent", lambda step: F.concat(step["before"], step["after"])), "")
    return (proved.select("family", "doc_id", F.col("digest").alias("leaf"), joined_digest(segments).alias("proof_sha256"),
                          folded.alias("folded_root"))
            .join(subroots.select("family", F.col("digest").alias("subroot")), "family")
            .withColumn("root", F.lit(root and root.digest))
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
