"""N-gram Jaccard join: documents whose sets of five-word shingles overlap by 0.8 or more.

A token-group matrix does the search. Similar sets are put into groups of bounded size, and
the matrix holds the tokens that occur in each group. A set looks up its rarest tokens in
the matrix to get candidate groups, the overlap with a group's token union bounds its
overlap with any member, and only groups that pass the bound are opened.

Most documents resemble no other. A set that links to another shares four fifths of its
tokens, so sets with more tokens of their own are settled before any group is made. That
test needs to look at only part of the token space. Equal sets count as one set throughout.
Sets and tokens go by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyframes.llm import tables, textbytes
from skyframes.llm.components import components
from skyframes.session import ship_package

WORDS = 5
PERCENT = 80  # least Jaccard similarity
TESTED_SHARE = 0.3  # of the token space, for the first test
GROUP_SETS = 1024
AT_ONCE = 32
_FACTORS = textbytes.powers(np.uint64(0xA0761D6478BD642F), WORDS)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; texts of fewer words have one for all their words."""
    raw, offsets = textbytes.utf8(column)
    raw = textbytes.LOWER[raw]
    begin, end, first = textbytes.word_bounds(raw, offsets)
    if not len(begin):
        return [np.zeros(0, np.uint64)] * len(column)
    words = textbytes.word_hashes(raw, begin, end)
    padded = np.r_[words, np.zeros(WORDS - 1, np.uint64)]
    shingles = textbytes.mix(sum(padded[k:k + len(words)] * _FACTORS[k] for k in range(WORDS)))
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if 0 < b - a < WORDS:
            short = (words[a:b] * _FACTORS[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(textbytes.mix(np.array([short])))
        else:
            out.append(np.unique(shingles[a:max(a, b - WORDS + 1)]))
    return out


def _fingerprint(tokens: np.ndarray) -> int:
    return int(textbytes.mix(np.array([textbytes.mix(tokens).sum(dtype=np.uint64)])).view(np.int64)[0])


def _sets(docs: DataFrame, share: float) -> DataFrame:
    """key, set_id, n_tokens and the tokens in the lowest ``share`` of the token space."""
    ship_package(docs.sparkSession)
    top = np.uint64(int(share * (1 << 64)) - 1) if share < 1 else np.uint64((1 << 64) - 1)

    def run(batches):
        for batch in textbytes.pieces(batches):
            found = shingle_sets(batch.column("text"))
            kept = [t[:np.searchsorted(t, top, "right")].view(np.int64) for t in found]
            flat = np.concatenate(kept) if kept else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([_fingerprint(t) for t in found], pa.int64()),
                 pa.array([len(t) for t in found], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, kept)]), pa.int32()), pa.array(flat, pa.int64()))],
                ["key", "set_id", "n_tokens", "tokens"])

    return docs.select("key", "text").mapInArrow(
        run, f"key {dict(docs.dtypes)['key']}, set_id long, n_tokens long, tokens array<long>")


def _own_at_most() -> Column:
    """How many tokens of its own a set can have and still link to another."""
    return F.floor((100 - PERCENT) * F.col("n_tokens") / 100)


def _promising(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Whole sets (set_id, n_tokens, tokens) of the documents that may link to a different set."""
    tokens = sets.select("set_id", F.explode("tokens").alias("token"))
    shared = tables.stored(tokens.groupBy("token").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b"))
                           .where("a < b").select("token"), "shared-tokens")
    hits = sets.select(F.col("key").alias("hit"), F.explode("tokens").alias("token")).join(
        shared, "token", "left_semi").groupBy("hit").count()
    # A short text may have no shared token in the tested part, so only the bound decides.
    tested = sets.select("key", "set_id", "n_tokens", F.size("tokens").alias("tested"))
    keys = tested.join(hits, F.col("key").eqNullSafe(F.col("hit")), "left").where(
        F.col("tested") - F.coalesce("count", F.lit(0)) <= _own_at_most()).groupBy("set_id").agg(F.min("key").alias("one")).select("one").distinct()
    chosen = docs.join(keys, F.col("key").eqNullSafe(F.col("one")), "left_semi")
    return tables.stored(_sets(chosen, 1.0).drop("key").dropDuplicates(["set_id"]), "similar-sets")


def _open_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each group's queries with its members; rows come sorted by group, members first."""
    held: list[tuple] = []
    group = None
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("token", "block", "part", "query", "set_id")),
                       _arrays(batch.column("tokens"))):
            if row[:3] != group:
                yield from _compare(held)
                held, group = [], row[:3]
            held.append(row[3:])
    yield from _compare(held)


def _arrays(column: pa.ListArray) -> list[np.ndarray]:
    at, flat = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False).view(np.uint64)
    return [flat[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def _compare(held: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Links of one group as a forest: enough of them to connect what the full list would connect."""
    members = [(s, t) for query, s, t in held if not query]
    queries = [(s, t) for query, s, t in held if query]
    if not members or not queries:
        return
    sizes = np.array([len(t) for _, t in members])
    tokens, owner = np.concatenate([t for _, t in members]), np.repeat(np.arange(len(members)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    roots: dict[int, int] = {}

    def root(x: int) -> int:
        while roots.setdefault(x, x) != x:
            roots[x] = x = roots[roots[x]]
        return x

    ids = np.array([s for s, _ in members])
    for at in range(0, len(queries), AT_ONCE):
        asked = queries[at:at + AT_ONCE]
        n = np.array([len(t) for _, t in asked])
        wanted, asker = np.concatenate([t for _, t in asked]), np.repeat(np.arange(len(asked)), n)
        first, last = np.searchsorted(tokens, wanted), np.searchsorted(tokens, wanted, "right")
        union = np.bincount(asker[last > first], minlength=len(asked))
        use = (last > first) & (100 * union >= PERCENT * n)[asker]  # the bound: open the group or not
        first, times, asker = first[use], (last - first)[use], asker[use]
        place = np.repeat(first - (np.cumsum(times) - times), times) + np.arange(times.sum())
        common = np.bincount(np.repeat(asker, times) * len(members) + owner[place],
                             minlength=len(asked) * len(members)).reshape(len(asked), -1)
        for q, m in zip(*np.nonzero(100 * common >= PERCENT * (n[:, None] + sizes - common))):
            a, b = root(asked[q][0]), root(int(ids[m]))
            roots[max(a, b)] = min(a, b)
    links = [(s, root(s)) for s in list(roots) if root(s) != s]
    if links:
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in zip(*links)], ["a", "b"])


def _links(sets: DataFrame) -> DataFrame:
    """Links between different sets, through the token-group matrix."""
    tokens = sets.select("set_id", "n_tokens", F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").count().where("count > 1")
    known = tables.stored(tokens.join(common, "token"), "common-tokens")
    # A set's group is named by its most frequent token, and large groups are cut into blocks.
    top = known.groupBy("set_id").agg(F.max(F.struct("count", "token")).alias("top"))
    members = tables.stored(top.select(
        "set_id", F.struct(F.col("top.token").alias("token"), F.pmod(
            F.xxhash64("set_id"), F.ceil(F.col("top.count") / GROUP_SETS)).alias("block")).alias("group")), "groups")
    matrix = known.join(members, "set_id").select("token", "group").distinct()
    # Of any this many tokens of a set, a similar set has at least one. The set's own tokens are passed over first.
    by_set = Window.partitionBy("set_id")
    rare = known.withColumn("own", F.col("n_tokens") - F.count("*").over(by_set)).withColumn(
        "rank", F.row_number().over(by_set.orderBy("count", "token"))).where(F.col("rank") + F.col("own") <= _own_at_most() + 1)
    asks = tables.stored(rare.select("set_id", "token").join(matrix, "token").select("set_id", "group").distinct(), "candidates")
    parts = asks.groupBy("group").agg(F.ceil(F.count("*") / GROUP_SETS).alias("parts"))
    queries = asks.join(parts, "group").select(
        "set_id", "group", F.pmod(F.xxhash64("set_id"), F.col("parts")).alias("part"), F.lit(True).alias("query"))
    shown = members.join(parts, "group").select(
        "set_id", "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(False).alias("query"))
    rows = queries.unionByName(shown).join(sets.select("set_id", "tokens"), "set_id").select("group.*", "part", "query", "set_id", "tokens")
    return rows.repartition("token", "block", "part").sortWithinPartitions("token", "block", "part", "query").mapInArrow(
        _open_groups, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (smallest key reachable by links) of every document.

    ``docs`` has key and text. Documents without words, null ones included, link to nothing.
    Repeated rows and equal texts are links of similarity 1.
    """
    docs = docs.select("key", "text")
    sets = tables.stored(_sets(docs, TESTED_SHARE), "shingle-sets")
    found = components(_links(_promising(docs, sets)))
    nodes = sets.where("n_tokens > 0").select("key", "n_tokens", "set_id").join(
        found, F.col("set_id") == F.col("node"), "left").select("key", "n_tokens", F.coalesce("component", "set_id").alias("component"))
    smallest = nodes.groupBy("component").agg(F.min("key").alias("component_id"))
    linked = nodes.join(smallest, "component").select("key", F.col("n_tokens").alias("n_shingles"), "component_id")
    return linked.unionByName(sets.where("n_tokens = 0").select(
        "key", F.col("n_tokens").alias("n_shingles"), F.col("key").alias("component_id")))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of shingles and the component of similar documents it is in."""
    docs = tables.read(spark, root, "documents").selectExpr("doc_id as key", "text")
    return similar_documents(docs).withColumnRenamed("key", "doc_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: of similar documents, keep the one with the smallest id.

    Ids may repeat or be null, so rows are numbered. Null ids come last, and the number decides between equal ids.
    """
    docs = tables.stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    found = similar_documents(docs.select(F.col("row").alias("key"), "doc.text"))
    linked = tables.stored(found.where("key != component_id").select(F.col("key").alias("row"), "component_id"), "linked")
    first = linked.select(F.col("component_id").alias("row"), "component_id").distinct()
    rows = linked.unionByName(first).join(docs.select("row", "doc.doc_id"), "row")
    kept = rows.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("kept")).select("kept.row")
    extra = rows.select("row").join(kept, "row", "left_anti")
    return docs.join(extra, "row", "left_anti").select("doc.*")
