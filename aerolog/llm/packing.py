"""Pack token sequences of fixed length by a plan over lengths, not documents.

Documents of one length are interchangeable, so best-fit packing needs only how
many pieces there are of each length: at most ``capacity`` numbers, whatever the
corpus size.  The plan says which sequences and offsets the pieces of a length
take, and each piece finds its place by its rank among those of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.storage import stored
from aerolog.llm.text import steps
from aerolog.llm.tokens import load_tokenizer, piece_ids, tokenizer_text

CAPACITY = 4096
#: Bytes of text whose ids are found in one step; the more, the fewer words are looked up again.
ENCODED_AT_ONCE = 2_000_000
#: Sequences whose ids are joined in one step.
JOINED_AT_ONCE = 1000


@dataclass
class Plan:
    """Slots of each length, by rank: from ``rank`` on, ``each`` pieces share a sequence.

    The slots of one length lie in a row from ``first[length]``.
    """

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    each: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of the piece with each rank among the pieces of its length."""
        # Runs are sorted by length and rank; ranks of one length stay below 2**48.
        run = np.searchsorted((self.length << 48) + self.rank, (length << 48) + rank, "right") - 1
        ahead = rank - self.rank[run]
        return self.sequence[run] + ahead // self.each[run], self.offset[run] + ahead % self.each[run] * length


def plan_best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Place pieces of each length, longest first, where the least room is left that they fit in.

    ``open_`` holds, by room left, runs of sequences (first, number).  Equal
    pieces fill the tightest sequences one after another, so a whole run is
    dealt with at once and the plan's size does not grow with the counts.
    """
    open_: dict[int, list[tuple[int, int]]] = {}
    runs, total = [], 0
    for length in sorted(counts, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of {length} does not fit a sequence of {capacity}")
        left, rank = counts[length], 0
        for room in [*sorted(r for r in open_ if r >= length), capacity]:
            each = room // length
            spans = open_.pop(room, []) if room < capacity else [(total, -(-left // each))] if left else []
            while spans and left:
                first, n = spans.pop()
                if room == capacity:
                    total += n
                full = min(n, left // each)
                placed = [(first, full, each)] if full else []
                if full < n and left > full * each:
                    placed.append((first + full, 1, left - full * each))
                for start, number, pieces in placed:
                    runs.append((length, rank, start, capacity - room, pieces))
                    rank += number * pieces
                    left -= number * pieces
                    open_.setdefault(room - pieces * length, []).append((start, number))
                used = sum(number for _, number, _ in placed)
                if used < n:
                    spans.append((first + used, n - used))
            if spans:
                open_.setdefault(room, []).extend(spans)
    table = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return Plan(*table, sequences=total)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY, text: str = "text") -> DataFrame:
    """The token ids of each text with ``end_id`` after them, cut where they exceed ``capacity``.

    For tokenizer files that drop white space.  Per piece: the columns of
    ``docs`` but ``text``, ``piece`` (from 0), ``start`` (ids before it),
    ``length``, ``ids_crc32`` (of little-endian 32-bit ids) and the ``ids``
    themselves, in 16 bits each if the whole vocabulary fits, else in 32; then
    ``task`` and ``place``, which number the pieces of one length within a task.
    A null text is an empty one, whose only id is ``end_id``.
    """
    spark = docs.sparkSession
    vocabulary = tokenizer_text(tokenizer_path)
    short = max(end_id, *load_tokenizer(vocabulary).get_vocab().values()) < 1 << 16
    content = spark.sparkContext.broadcast(vocabulary)
    new = {"piece": "int", "start": "long", "length": "long", "ids_crc32": "long", "ids": "binary", "task": "int", "place": "long"}
    kept = [c for c in docs.columns if c != text and c not in new]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("__text"))
    schema = rows.select(*[F.col(f"`{c}`") for c in kept], *[F.lit(None).cast(t).alias(c) for c, t in new.items()]).schema
    step, end = 4 * capacity, np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, encoder = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64), None
        for batch in steps(batches, "__text", ENCODED_AT_ONCE):
            encoder = piece_ids(content.value) if encoder is None else encoder
            source, piece, start, length, check, data, place = [], [], [], [], [], [], []
            for row, whole in enumerate(encoder.of_texts(batch.column(batch.num_columns - 1))):
                whole += end
                for k, at in enumerate(range(0, len(whole), step)):
                    part = whole[at : at + step]
                    n = len(part) // 4
                    source.append(row)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(n)
                    check.append(zlib.crc32(part))
                    place.append(int(seen[n]))
                    seen[n] += 1
                    data.append(np.frombuffer(part, "<u4").astype("<u2").tobytes() if short else bytes(part))
            carried = batch.select(kept).take(pa.array(source, pa.int32())).columns if kept else []
            made = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(check, pa.int64()), pa.array(data, pa.binary()), pa.array([task] * len(piece), pa.int32()), pa.array(place, pa.int64())]
            yield pa.RecordBatch.from_arrays([*carried, *made], names=[*kept, *new])

    return rows.mapInArrow(encode, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece its ``sequence_id`` and ``offset``; sequences have no gaps.

    ``pieces`` comes from :func:`token_pieces`, stored: the numbers that its
    tasks gave must not change between the two passes over it.  Ranks within a
    length are those numbers plus what earlier tasks have of that length, so no
    task holds all pieces of a length.
    """
    spark = pieces.sparkSession
    by_task = stored(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    # At most `capacity` rows.
    plan = plan_best_fit({r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    sent = spark.sparkContext.broadcast(plan)
    before = by_task.selectExpr("length", "task", "sum(n) OVER (PARTITION BY length ORDER BY task) - n AS earlier")
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("earlier") + F.col("place"))
    kept = [F.col(f"`{c}`") for c in pieces.columns if c not in ("task", "place")]

    # Only lengths and ranks go to Python, not the ids.
    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in sent.value.place(length.to_numpy(), rank.to_numpy())], names=["sequence_id", "offset"])

    return ranked.select(*kept, place("length", "rank").alias("__at")).select(*kept, "__at.sequence_id", "__at.offset")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """Whole sequences of packed pieces: ``sequence_id``, ``ids`` and ``pieces``.

    ``ids`` are all token ids of the sequence as little-endian 32-bit numbers;
    ``pieces`` says, by ``offset``, which part of which document they are.
    """
    told = [F.col(f"`{c}`") for c in packed.columns if c not in ("sequence_id", "offset", "ids")]
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", *told, "ids"))).alias("parts"))
    rows = parts.select("sequence_id", F.transform("parts", lambda part: part["ids"]).alias("ids"), F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, JOINED_AT_ONCE):
                some = batch.slice(at, JOINED_AT_ONCE)
                joined = []
                for pieces, lengths in zip(some["ids"], some["pieces"]):
                    data = b"".join(pieces.values.to_pylist())
                    short = len(data) == 2 * pc.sum(lengths.values.field("length")).as_py()
                    joined.append(np.frombuffer(data, "<u2").astype("<u4").tobytes() if short else data)
                yield pa.RecordBatch.from_arrays([some["sequence_id"], pa.array(joined, pa.binary()), some["pieces"]], names=["sequence_id", "ids", "pieces"])

    return rows.mapInArrow(join, rows.withColumn("ids", F.lit(b"")).schema)


def piece_places(sequences: DataFrame) -> DataFrame:
    """One row per piece of whole sequences: its columns, ``sequence_id`` and ``offset``."""
    pieces = sequences.select("sequence_id", F.explode("pieces").alias("piece"))
    told = [c for c in sequences.schema["pieces"].dataType.elementType.names if c != "offset"]
    return pieces.select(*[F.col("piece")[c].alias(c) for c in told], "sequence_id", F.col("piece")["offset"].alias("offset"))
