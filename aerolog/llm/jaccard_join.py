"""Group documents whose word n-grams overlap, losing no link.

1. Equal n-gram sets are one *text*, named by its smallest document id.
2. Of a text with n n-grams, of which m may be missing in a similar one, the 2m + 1
   smallest by hash are compared over all texts.  Similar texts have about half of
   these in common, so a text that shares fewer of its own is linked with nothing;
   the others are joined by their rarest shared ones, of which similar texts have
   one in common.
3. Texts connected by such n-grams form pools, and links never leave a pool.
   Small pools are searched together in one task, a large one in parts that are
   dealt anew several times; what is left between its groups is checked by pairs.
4. In a task an inverted list per n-gram answers which texts reach the needed
   overlap: short lists are merged, and the long ones are only probed for the
   texts that the short ones bring up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.llm.graph import components
from aerolog.llm.storage import stored
from aerolog.llm.text import mix, shingles, steps, words

#: N-grams of the texts that one task searches.
SEARCHED_AT_ONCE = 3_000_000
#: A table of document ids up to this many rows is broadcast; a larger one is joined by a shuffle.
BROADCAST_ROWS = 500_000
#: Times that a large pool is dealt into parts before pairs are checked.
DEALS = 3


def ngram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(bounds by text, hashes): the sorted distinct n-grams of each text, A to Z lower-cased."""
    w = words(texts, fold=True)
    doc, grams = shingles(w, w.hashes(), size)
    order = np.argsort(doc, kind="stable")
    doc, grams = doc[order], grams[order]
    # Sorting each text's few n-grams by themselves is cheaper than sorting all by text and n-gram.
    ends = np.searchsorted(doc, np.arange(len(texts) + 1)).tolist()
    for start, end in zip(ends, ends[1:]):
        grams[start:end].sort()
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (grams[1:] != grams[:-1])
    return np.searchsorted(doc[new], np.arange(len(texts) + 1)), grams[new]


def _least_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """The overlap that any text similar to one with ``size`` n-grams has with it."""
    return -(-size * percent // 100)


def _least_shared(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of its smallest n-grams a text shares at least with those of a similar one.

    Holds for the smaller of two texts, which has at least ``_least_overlap`` n-grams.
    """
    other = _least_overlap(size, percent)
    least = _least_overlap(other, percent)
    return np.minimum(other - least + 1, least)


def text_signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: its n-gram set's size and 128-bit name, its smallest n-grams, and how many of them it must share."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            bounds, grams = ngram_sets(batch["text"], size)
            n = np.diff(bounds)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + np.uint64(salt)), dtype=np.uint64)]) for salt in (11, 23)]
            a, b = ((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums)
            taken = np.minimum(n, 2 * (n - _least_overlap(n, percent)) + 1)
            place = np.arange(len(grams)) - np.repeat(bounds[:-1], n)
            keys = grams[place < np.repeat(taken, n)].view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(taken)]), pa.int32()), pa.array(keys))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (n, a, b)), lists, pa.array(_least_shared(n, percent))], names=["doc_id", "n", "set_a", "set_b", "smallest", "must_share"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, n long, set_a long, set_b long, smallest array<long>, must_share long")


def _meetings(signed: DataFrame, texts: DataFrame) -> DataFrame:
    """(doc_id, gram, n): the n-grams over which each distinct text may meet similar ones."""
    grams = signed.join(texts.select("doc_id", "set_a", "set_b"), ["doc_id", "set_a", "set_b"], "left_semi")
    grams = grams.select("doc_id", F.explode("smallest").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    shared = grams.join(shared, "gram").join(texts.select("doc_id", "n", "must_share"), "doc_id")
    # One text's own n-grams are few; all but `must_share` - 1 of them, the rarest, are enough.
    of_text = Window.partitionBy("doc_id")
    ranked = shared.select("*", F.count(F.lit(1)).over(of_text).alias("found"), F.row_number().over(of_text.orderBy("times", "gram")).alias("rank"))
    return ranked.where("rank <= found - must_share + 1").select("doc_id", "gram", "n")


def search_overlaps(bounds: np.ndarray, grams: np.ndarray, percent: int) -> np.ndarray:
    """For each set the smallest position of a set that it is linked to, directly or over others.

    Sets lie in ``grams`` between ``bounds``.  Lists longer than most are set
    aside: a set that reaches the overlap must appear in the short ones as often
    as the overlap exceeds the number of long ones.  Sets that are already
    connected are not compared again.
    """
    count = len(bounds) - 1
    root = np.arange(count)
    size = np.diff(bounds)
    # One inverted list per n-gram that two sets share; each list is sorted by set.
    owner = np.repeat(np.arange(count), size)
    _, gram = np.unique(grams, return_inverse=True)
    order = np.argsort(gram, kind="stable")
    posting, length = owner[order], np.bincount(gram) if len(gram) else np.zeros(0, np.int64)
    start = np.cumsum(length) - length
    placed = gram[order].astype(np.int64) * count + posting
    for x in range(count):
        needed = int(_least_overlap(size[x], percent))
        mine = gram[bounds[x] : bounds[x + 1]]
        if not len(mine):
            continue
        mine = mine[np.argsort(length[mine], kind="stable")]
        # At most `needed - 1` lists may be long, else the short ones need not show a match.
        n_long = min(needed - 1, int(0.8 * needed))
        short, long = mine[: len(mine) - n_long], mine[len(mine) - n_long :]
        short = short[length[short] > 1]
        if not len(short):
            continue
        spans = length[short]
        merged = np.sort(posting[np.repeat(start[short] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())])
        heads = np.flatnonzero(np.concatenate([[True], merged[1:] != merged[:-1]]))
        met, times = merged[heads], np.diff(np.concatenate([heads, [len(merged)]]))
        # Jaccard: 100 * overlap >= percent * (size x + size y - overlap).
        overlap = -(-percent * (size[x] + size[met]) // (100 + percent))
        ok = (met < x) & (overlap <= np.minimum(size[x], size[met])) & (times >= overlap - n_long)
        met, times, overlap = met[ok], times[ok], overlap[ok]
        best = np.argsort(-times, kind="stable")
        met, times, overlap = met[best], times[best], overlap[best]
        step = 8
        while True:
            apart = root[met] != root[x]
            met, times, overlap = met[apart], times[apart], overlap[apart]
            if not len(met):
                break
            some = met[:step]
            wanted = (long[:, None] * count + some).ravel()
            at = np.searchsorted(placed, wanted)
            there = (placed[np.minimum(at, len(placed) - 1)] == wanted).reshape(len(long), len(some)).sum(0)
            linked = some[times[:step] + there >= overlap[:step]]
            if len(linked):
                joined = np.unique(np.append(root[linked], root[x]))
                root[np.isin(root, joined)] = joined[0]
            met, times, overlap = met[step:], times[step:], overlap[step:]
            step = min(4 * step, 4096)
    return root


def _search(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, root): what each document of ``members`` (doc_id, bin) is linked to within its bin."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id").combine_chunks()
        ids = table["doc_id"].combine_chunks()
        # Taken in steps: hashing needs many times the memory of the text it works on.
        sets = [ngram_sets(batch["text"], size) for batch in steps(table.to_batches())]
        bounds = np.cumsum(np.concatenate([[0], *[np.diff(b) for b, _ in sets]]))
        root = search_overlaps(bounds, np.concatenate([grams for _, grams in sets]), percent)
        return pa.table({"doc_id": ids, "root": ids.take(pa.array(root))})

    return docs.select("doc_id", "text").join(members, "doc_id").groupBy("bin").applyInArrow(search, f"doc_id {kind}, root {kind}")


def link_similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, searched_at_once: int = SEARCHED_AT_ONCE) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``n_shingles`` and ``component_id``.

    Two documents are linked when the distinct runs of ``size`` words that both
    have are at least ``percent`` of those that either has; a shorter text is one
    run.  ``component_id`` is the smallest id reachable over links, itself
    included.  Words are runs of characters but blanks and U+0009 to U+000D, with
    A to Z lower-cased.  A text without words is linked with nothing.  Rows that
    share an id count as one document; a row with a null id keeps its count, and
    its component is that of documents with the same runs, else null.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    signed = stored(text_signatures(docs, size, percent), "text-signatures")
    name = ["set_a", "set_b", "n"]
    texts = stored(signed.where("n > 0").groupBy(*name, "must_share").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null"), "distinct-texts")

    meets = stored(_meetings(signed, texts), "shared-ngrams")
    # Texts with a common n-gram are connected through the smallest id that has it.
    hubs = meets.groupBy("gram").agg(F.min("doc_id").alias("hub"))
    edges = meets.join(hubs, "gram").where("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    pools = stored(components(edges).join(texts.select(F.col("doc_id").alias("node"), "n"), "node"), "pools")

    weights = pools.groupBy("component").agg(F.sum("n").alias("weight"))
    total = weights.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    bins = 2 * total // searched_at_once + 1
    members = pools.join(weights, "component").select(F.col("node").alias("doc_id"), "component", "weight")
    small = members.where(F.col("weight") <= searched_at_once)
    small_bin = F.struct(F.lit(0).cast("long").alias("deal"), F.pmod(F.xxhash64("component"), F.lit(bins)).alias("part"), F.lit(None).cast(docs.schema["doc_id"].dataType).alias("pool"))
    found = stored(_search(small.select("doc_id", small_bin.alias("bin")), docs, size, percent), "links").where("root <> doc_id")
    links = found.select(F.col("root").alias("a"), F.col("doc_id").alias("b"))

    large = members.where(F.col("weight") > searched_at_once)
    if not large.isEmpty():
        links = links.unionByName(_links_in_large_pools(large, meets, docs, size, percent, searched_at_once))
    groups = components(links)
    roots = texts.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(*name, F.coalesce("component", "doc_id").alias("component_id"))
    known = signed.where("n > 0").select("doc_id", *name).join(roots, name, "left").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return known.unionByName(signed.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def _links_in_large_pools(large: DataFrame, meets: DataFrame, docs: DataFrame, size: int, percent: int, searched_at_once: int) -> DataFrame:
    """Links (a, b) that connect all that is connected in pools too large for one task."""
    deals = F.explode(F.sequence(F.lit(1), F.lit(DEALS))).alias("deal")
    dealt = large.select("doc_id", "component", "weight", deals)
    parts = F.ceil(2 * F.col("weight") / searched_at_once)
    bin_ = F.struct(F.col("deal").cast("long").alias("deal"), F.pmod(F.xxhash64("doc_id", "deal"), parts).alias("part"), F.col("component").alias("pool"))
    found = stored(_search(dealt.select("doc_id", bin_.alias("bin")), docs, size, percent), "dealt-links").where("root <> doc_id")
    links = found.select(F.col("root").alias("a"), F.col("doc_id").alias("b")).distinct()
    groups = components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("so_far"))
    left = meets.join(large.select("doc_id"), "doc_id").join(groups, "doc_id", "left")
    left = stored(left.select("doc_id", "gram", "n", F.coalesce("so_far", "doc_id").alias("so_far")), "unlinked")
    # Only n-grams that still lie in two groups can hold a missing link.
    open_ = left.groupBy("gram").agg(F.min("so_far").alias("low"), F.max("so_far").alias("high")).where("low < high").select("gram")
    left = left.join(open_, "gram")
    other = left.select("gram", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "n", "so_far")])
    fits = (F.col("so_far") < F.col("so_far_b")) & (100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b"))
    pairs = stored(left.join(other, "gram").where(fits).select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b")).distinct(), "open-pairs")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            bounds, grams = ngram_sets(batch["text"], size)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams.view(np.int64)))], names=["doc_id", "grams"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    asked = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    full = stored(docs.join(asked, "doc_id").mapInArrow(sets, f"doc_id {kind}, grams array<long>"), "open-sets")
    both = pairs.join(full.select(F.col("doc_id").alias("a"), F.col("grams").alias("x")), "a").join(full.select(F.col("doc_id").alias("b"), F.col("grams").alias("y")), "b")
    overlap = F.size(F.array_intersect("x", "y"))
    return links.unionByName(both.where((100 + percent) * overlap >= percent * (F.size("x") + F.size("y"))).select("a", "b"))
