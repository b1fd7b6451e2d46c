"""Compress vectors to a few bytes with codebooks learned in exact integers.

A vector is cut into consecutive parts, and each part is replaced by the number
of its nearest codebook entry.  Codebooks come from Lloyd's rounds: assign every
part, then move every entry to the mean of its parts.  Most entries soon stand
still.  A part whose own entry did not move is compared only with entries that
did, against the exact distance stored for it; other parts look at all entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.storage import stored

#: Largest integer component that can be coded: its squares still add up in 64 bits.
LARGEST = 2**27


@dataclass
class Codebook:
    """The entries of one part position, and which of them moved in the last update."""

    entries: np.ndarray
    moved: np.ndarray

    def updated(self, sums: dict[int, tuple[int, list[int]]]) -> Codebook:
        """Each entry at the rounded-down mean of its parts; entries without parts stay."""
        entries = self.entries.copy()
        for entry, (count, total) in sums.items():
            entries[entry] = np.array(total, np.int64) // count
        return Codebook(entries, (entries != self.entries).any(1))


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every part (row) to every entry (column)."""
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * parts.shape[1] * int(largest) ** 2 < 2**53:
        # Doubles hold all sums exactly, and their products are much faster.
        parts, entries = parts.astype(float), entries.astype(float)
    return ((parts**2).sum(1)[:, None] - 2 * (parts @ entries.T) + (entries**2).sum(1)).astype(np.int64)


def assign(parts: np.ndarray, book: Codebook, entry: np.ndarray, distance: np.ndarray) -> None:
    """Bring each part's nearest ``entry`` and its ``distance`` up to date, in place.

    ``entry`` is -1 for parts never assigned.  Ties go to the lower entry.
    """
    settled = (entry >= 0) & ~book.moved[entry]
    full = np.flatnonzero(~settled)
    if len(full):
        all_ = squared_distances(parts[full], book.entries)
        entry[full] = all_.argmin(1)
        distance[full] = all_.min(1)
    active, settled = np.flatnonzero(book.moved), np.flatnonzero(settled)
    if len(active) and len(settled):
        some = squared_distances(parts[settled], book.entries[active])
        best, nearest = active[some.argmin(1)], some.min(1)
        better = (nearest < distance[settled]) | ((nearest == distance[settled]) & (best < entry[settled]))
        entry[settled[better]], distance[settled[better]] = best[better], nearest[better]


def _assigned(state: DataFrame, books: list[Codebook], bounds: list[int]) -> DataFrame:
    """``state`` with new entries and distances; then, from each task, the sums of its parts.

    The sums are rows of their own with ``part``, ``of``, ``members`` and ``sums``,
    so one pass over the vectors gives both.
    """
    sent = state.sparkSession.sparkContext.broadcast(books)
    names, schema = state.columns, state.schema

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = sent.value
        sums = [np.zeros((len(b.entries), b.entries.shape[1] + 1), np.int64) for b in books]
        for batch in batches:
            batch = batch.filter(pa.compute.is_valid(batch["ints"]))
            if not batch.num_rows:
                continue
            vectors = batch["ints"].flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            known = batch["entries"].null_count == 0
            shape = (batch.num_rows, len(books))
            entry = batch["entries"].flatten().to_numpy().reshape(shape).astype(np.int64) if known else np.full(shape, -1)
            distance = batch["distances"].flatten().to_numpy().reshape(shape).copy() if known else np.zeros(shape, np.int64)
            for p, book in enumerate(books):
                parts = vectors[:, bounds[p] : bounds[p + 1]]
                mine, far = entry[:, p].copy(), distance[:, p].copy()
                assign(parts, book, mine, far)
                entry[:, p], distance[:, p] = mine, far
                order = np.argsort(mine, kind="stable")
                heads = np.flatnonzero(np.diff(mine[order], prepend=-1))
                sums[p][mine[order][heads], 1:] += np.add.reduceat(parts[order], heads)
                sums[p][:, 0] += np.bincount(mine, minlength=len(sums[p]))
            offsets = pa.array(np.arange(batch.num_rows + 1) * len(books), pa.int32())
            lists = {"entries": pa.ListArray.from_arrays(offsets, pa.array(entry.ravel(), pa.int32())), "distances": pa.ListArray.from_arrays(offsets, pa.array(distance.ravel()))}
            yield pa.RecordBatch.from_arrays([lists.get(n, batch[n]) for n in names], names=names)
        rows = [(p, e, int(row[0]), row[1:].tolist()) for p, table in enumerate(sums) for e, row in enumerate(table) if row[0]]
        if rows:
            part, of, members, totals = zip(*rows)
            told = {"part": pa.array(part, pa.int32()), "of": pa.array(of, pa.int32()), "members": pa.array(members, pa.int64()), "sums": pa.array(totals, pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_arrays([told.get(n, pa.nulls(len(rows), batch_type(n))) for n in names], names=names)

    from pyspark.sql.pandas.types import to_arrow_schema

    types = {f.name: f.type for f in to_arrow_schema(schema)}
    batch_type = types.__getitem__
    return state.mapInArrow(work, schema)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, list[np.ndarray]]:
    """The codes of all vectors, and the final codebook of each part position.

    Per row of ``vectors``: its columns but ``vector``; ``entries``, the nearest
    codebook entry of each part; and ``distances``, the squared distances to
    them.  Other columns of these names, and of ``ints``, ``part``, ``of``,
    ``members`` and ``sums``, are replaced.  Components count as
    ``floor(scale * x)``; the first codebook is made of the parts of the
    ``entries`` vectors with the smallest ids (of repeated ids, the smaller
    vector first; null ids last).

    Rows whose vector is null or empty, or holds a null or non-finite component,
    are left out.  A vector of another length than the one with the smallest id,
    or with a component beyond ``LARGEST`` after scaling, keeps its row with null
    ``entries`` and ``distances``.  An empty table gives empty codebooks.
    """
    made = {"ints": "array<int>", "entries": "array<int>", "distances": "array<bigint>", "part": "int", "of": "int", "members": "bigint", "sums": "array<bigint>"}
    carried = [F.col(f"`{c}`") for c in vectors.columns if c != vector and c not in made]
    x = F.col(f"`{vector}`")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(x.isNotNull() & (F.size(x) > 0) & F.coalesce(finite, F.lit(False)))
    # Until the length is checked, it stands in a column that is filled later.
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    fits = F.forall(x, lambda v: F.abs(v.cast("double") * scale) < LARGEST)
    rows = rows.select(*carried, F.size(x).alias("sums"), F.when(fits, scaled.cast("array<int>")).alias("ints"))
    first = rows.where("ints is not null").orderBy(F.col(f"`{id}`").asc_nulls_last(), "ints")
    head = first.select("sums").first()
    width = head[0] if head else 0
    coded = F.when(F.col("sums") == width, F.col("ints")).alias("ints")
    rows = rows.select(*carried, coded, *[F.lit(None).cast(t).alias(n) for n, t in made.items() if n != "ints"])
    seeds = [r[0] for r in first.where(F.col("sums") == width).select("ints").limit(entries).collect()]
    seeds = np.array(seeds, np.int64).reshape(len(seeds), width)
    bounds = [width * p // parts for p in range(parts + 1)]
    books = [Codebook(seeds[:, a:b], np.ones(len(seeds), bool)) for a, b in zip(bounds, bounds[1:])]

    state = rows.where("ints is not null")
    widest = max(b - a for a, b in zip(bounds, bounds[1:]))
    for _ in range(rounds):
        state = stored(_assigned(state, books, bounds), "vector-codes")
        sums = state.where("part is not null").groupBy("part", "of").agg(F.sum("members").alias("members"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(widest)]).alias("sums"))
        # At most `parts` times `entries` rows.
        new: list[dict] = [{} for _ in books]
        for r in sums.collect():
            new[r["part"]][r["of"]] = (r["members"], r["sums"][: bounds[r["part"] + 1] - bounds[r["part"]]])
        books = [book.updated(found) for book, found in zip(books, new)]
    state = stored(_assigned(state, books, bounds), "vector-codes").where("part is null")
    told = [*carried, F.col("entries"), F.col("distances")]
    return state.select(*told).unionByName(rows.where("ints is null").select(*told)), [b.entries for b in books]
