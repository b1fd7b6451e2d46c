"""Say which tokens of two tokenizers cover the same text, and how usual each pair is.

Both token rows of a text are cut wherever tokens of both end at the same byte;
tokens between two cuts form a group and are linked with each other.

Both tokenizers always end a token where a blank or line break follows other
text, so the stretches between such places are worked out once each and
remembered.  Very long texts are cut into ranges anywhere.  A range gives a
fragment: an open prefix before its first sure cut, closed groups, and an open
suffix after its last one.  Two neighbours join by closing what lies between them,
in any order, so fragments of one text are joined in a tree of Spark tasks.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.storage import stored
from aerolog.llm.text import steps
from aerolog.llm.tokens import load_tokenizer, tokenizer_text

#: Characters of one range of a long text.
RANGE = 50_000
#: Fragments joined in one task per level of the tree.
JOINED = 8
#: Stretches that a Python process remembers before it starts anew.
REMEMBERED = 200_000
#: Pairs of ids whose counts are sent to all tasks; more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000
#: Both tokenizers end a token here: between other text and a blank or line break.
SURE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
#: Stretches of ASCII signs and Latin-1 letters, and where byte-level files cut them.
PLAIN = re.compile("[ \n][!-~À-ÖØ-öø-ÿ]+").fullmatch
PLAIN_RUNS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[^\sA-Za-z0-9À-ÖØ-öø-ÿ]+|\n").findall

#: Links of a group from which its repeated ids are put together first.
LONG_GROUP = 4096
#: Bits of a token id; two ids and the number of a row in its batch are one 64-bit number.
ID_BITS = 20

CLOSED = {"groups": "string", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "whole": "boolean", "pairs": "array<bigint>", "times": "array<bigint>"}


def byte_level_strings() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable characters of Latin-1 stand for themselves, the other bytes in
    order for the characters from U+0100 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def added(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, and how often each occurs."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[heads], np.add.reduceat(times[order], heads) if len(heads) else times


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1 ... of all runs in a row."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def flat(rows) -> np.ndarray:
    """The numbers of all rows in a row."""
    return np.array(list(chain.from_iterable(rows)), np.int64)


def content(strings: pa.Array) -> np.ndarray:
    """The bytes of a whole large array of strings."""
    data = strings.buffers()[2]
    return np.frombuffer(data, np.uint8)[: pc.sum(pc.binary_length(strings)).as_py() or 0] if data else np.zeros(0, np.uint8)


def joined(strings: pa.Array, ends: np.ndarray) -> pa.Array:
    """The strings up to each end, as one string each."""
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, np.int64)[np.append(0, ends)] if len(strings) else np.zeros(len(ends) + 1, np.int64)
    return pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(at), data or pa.py_buffer(b""))


class Alignments(dict):
    """What is known of stretches of text: each one's number in the tables below.

    ``shown`` has its groups as text, ``sums`` its numbers of tokens, groups and
    links and whether both tokenizers keep its bytes, and ``bounds`` where its
    linked pairs of ids lie in ``pairs`` and ``times``.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.first, self.second = load_tokenizer(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.first.encode_special_tokens = True
        value, vocabulary = byte_level_strings(), self.first.get_vocab()
        rules = json.loads(byte_level)
        cuts, model = rules["pre_tokenizer"] or {}, rules["model"]
        self.known_cuts = (cuts.get("type"), cuts.get("use_regex"), cuts.get("add_prefix_space")) == ("ByteLevel", True, False)
        self.known_cuts &= not any([rules["normalizer"], model.get("continuing_subword_prefix"), model.get("end_of_word_suffix")])
        self.known_cuts &= all(t["special"] for t in rules["added_tokens"]) and value.keys() <= vocabulary.keys()
        # The character of each byte; byte 0, which plain stretches lack, stands between runs.
        self.signs = np.zeros(256, "<u4")
        self.signs[list(value.values())] = [ord(c) for c in value]
        self.signs[0] = ord(" ")
        strings = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any("▁" in s.lstrip("▁") or "\n" in s[1:] for s in strings):
            raise ValueError("the second tokenizer has tokens that go on over blanks or line breaks")
        if max(*vocabulary.values(), len(strings)) >> ID_BITS:
            raise ValueError(f"ids take more than {ID_BITS} bits")
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
        self.second_bytes = [bytes([int(s[3:5], 16)]) if self.second.is_byte(i) else s.replace("▁", " ").encode() for i, s in enumerate(strings)]
        self.lengths = [np.array([len(t) for t in tokens]) for tokens in (self.first_bytes, self.second_bytes)]
        # Each id as it is shown inside a group and at its end.
        self.names = pa.array([f"{i}{mark}" for tokens, end in ((self.first_bytes, "|"), (self.second_bytes, ";")) for i in range(len(tokens)) for mark in (",", end)], pa.large_string())
        self.bytes = [pa.array(tokens, pa.large_binary()) for tokens in (self.first_bytes, self.second_bytes)]
        self.blank = self.second.piece_to_id("▁")
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.shown = pa.array([], pa.large_string())
        self.sums, self.bounds = np.zeros((0, 5), np.int64), np.zeros(1, np.int64)
        self.pairs = self.times = np.zeros(0, np.int64)

    def learn(self, stretches: set[str]) -> None:
        """Work out all new stretches; each starts with a blank or a line break."""
        if len(self) > REMEMBERED:
            self.forget()
        new = stretches.difference(self)
        if not new:
            return
        plain = list(filter(PLAIN, new)) if self.known_cuts else []
        other = list(new.difference(plain))
        new = plain + other
        self.update(zip(new, range(len(self), len(self) + len(new))))
        text = pa.array(new, pa.large_string())
        sizes = pc.binary_length(text).to_numpy()
        a = self.merged(plain)
        n_a = np.diff(np.searchsorted(self.lengths[0][a].cumsum(), sizes[: len(plain)].cumsum()) + 1, prepend=0) if plain else np.zeros(0, np.int64)
        ours = [e.ids for e in self.first.encode_batch_fast(other, add_special_tokens=False)] if other else []
        a, n_a = np.concatenate([a, flat(ours)]), np.concatenate([n_a, np.array([len(x) for x in ours], np.int64)])
        # The second tokenizer puts a blank first.
        theirs = self.second.encode([s[1:] if s[0] == " " else s for s in new], num_threads=1)
        theirs = [b if s[0] == " " and s != " " else [self.blank] if s == " " else b[1:] for s, b in zip(new, theirs)]
        b, n_b = flat(theirs), np.array([len(x) for x in theirs], np.int64)
        same = self.same_bytes(text, sizes, (a, b), (n_a, n_b))
        a, b, n_a, n_b = a[np.repeat(same, n_a)], b[np.repeat(same, n_b)], n_a * same, n_b * same

        # Both rows of tokens have the same bytes, so one pass finds the groups of all stretches.
        _, at, at_b = np.intersect1d(self.lengths[0][a].cumsum(), self.lengths[1][b].cumsum(), assume_unique=True, return_indices=True)
        in_a, in_b = np.diff(at, prepend=-1), np.diff(at_b, prepend=-1)
        start_a, start_b = at + 1 - in_a, at_b + 1 - in_b
        n_groups = np.diff(np.searchsorted(at, n_a.cumsum()), prepend=0)
        shown = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.isin(np.arange(len(a)), at), np.isin(np.arange(len(b)), at_b)
        shown[runs(start_a + start_b, in_a)] = 2 * a + last_a
        shown[runs(start_a + start_b + in_a, in_b)] = 2 * (len(self.first_bytes) + b) + last_b
        self.shown = pa.concat_arrays([self.shown, joined(self.names.take(pa.array(shown)), (n_a + n_b).cumsum())])

        links = in_a * in_b
        pairs, times, sizes = [], [], links.copy()
        # Of a long group, repeated ids are paired once and counted.
        long = np.flatnonzero(links > LONG_GROUP)
        for i, j in zip([0, *(long + 1)], [*long, len(links)]):
            within = runs(np.zeros(j - i, np.int64), links[i:j])
            width = np.repeat(in_b[i:j], links[i:j])
            pairs.append((a[np.repeat(start_a[i:j], links[i:j]) + within // width] << ID_BITS) + b[np.repeat(start_b[i:j], links[i:j]) + within % width])
            times.append(np.ones(len(within), np.int64))
            if j < len(links):
                (x, n), (y, m) = np.unique(a[start_a[j] :][: in_a[j]], return_counts=True), np.unique(b[start_b[j] :][: in_b[j]], return_counts=True)
                pairs.append(((x[:, None] << ID_BITS) + y).ravel())
                times.append((n[:, None] * m).ravel())
                sizes[j] = len(times[-1])
        up_to = n_groups.cumsum()
        of_groups = lambda x: np.diff(np.append(0, x.cumsum())[up_to], prepend=0)
        self.sums = np.concatenate([self.sums, np.stack([n_a, n_b, n_groups, of_groups(links), same], 1)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + of_groups(sizes).cumsum()])
        self.pairs, self.times = np.concatenate([self.pairs, *pairs]), np.concatenate([self.times, *times])

    def merged(self, plain: list[str]) -> np.ndarray:
        """The first tokenizer's ids of plain stretches in a row.

        The stretches are cut here, as the tokenizer would, and each distinct run is
        only merged by it: most of its time on a short text goes to the cutting.
        """
        data = np.frombuffer("\0".join(PLAIN_RUNS("".join(plain))).encode(), np.uint8)
        runs = self.signs[data].tobytes().decode("utf-32-le").split(" ") if plain else []
        merge = self.first.model.tokenize
        ids = {run: [token.id for token in merge(run)] for run in set(runs)}
        return flat(map(ids.__getitem__, runs))

    def same_bytes(self, text: pa.Array, sizes: np.ndarray, ids: tuple, counts: tuple) -> np.ndarray:
        """Whether both rows of tokens of each stretch have its bytes."""
        lengths = [np.diff(np.append(0, size[i].cumsum())[n.cumsum()], prepend=0) for size, i, n in zip(self.lengths, ids, counts)]
        same = (lengths[0] == sizes) & (lengths[1] == sizes)
        level = same.copy()
        expected, stretch = content(text)[np.repeat(level, sizes)], np.repeat(np.flatnonzero(level), sizes[level])
        for tokens, i, length in zip(self.bytes, ids, lengths):
            wrong = content(tokens.take(pa.array(i)))[np.repeat(level, length)] != expected
            same[stretch[wrong]] = False
        return same

    def closed(self, rows: list[list[str]]) -> dict[str, list]:
        """The ``CLOSED`` columns of rows of whole stretches."""
        self.learn(set(chain.from_iterable(rows)))
        counts = np.array([len(r) for r in rows], np.int64)
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(rows)), np.int64, counts.sum())
        ends = counts.cumsum()
        sums = np.diff(np.concatenate([np.zeros((1, 5), np.int64), self.sums[numbers].cumsum(0)])[ends], axis=0, prepend=np.zeros((1, 5), np.int64))
        spans = self.bounds[numbers + 1] - self.bounds[numbers]
        found = runs(self.bounds[numbers], spans)
        row = np.repeat(np.repeat(np.arange(len(rows)), counts), spans)
        keys, times = added((row << 2 * ID_BITS) + self.pairs[found], self.times[found])
        bounds = pa.array(np.searchsorted(keys, np.arange(len(rows) + 1) << 2 * ID_BITS), pa.int32())
        lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (keys & (1 << 2 * ID_BITS) - 1, times)]
        groups = joined(self.shown.take(pa.array(numbers)), ends).cast(pa.string())
        return dict(zip(CLOSED, (groups, *sums.T[:4], sums[:, 4] == counts, *lists)))


@lru_cache(1)
def alignments(byte_level: str, pieces: bytes) -> Alignments:
    """What this Python process knows of two tokenizers, over all its tasks."""
    return Alignments(byte_level, pieces)


def fragment(text: str) -> tuple[str, list[str], str | None]:
    """(prefix, stretches, suffix) of a range; a range without a sure cut is all prefix, its suffix null."""
    first, *rest = SURE_CUT.split(text)
    return (first, rest[:-1], rest[-1]) if rest else (first, [], None)


def merged(left: dict, right: dict, known: Alignments) -> dict:
    """The fragment of two neighbouring ones."""
    no_cut_left, no_cut_right = left["suffix"] is None, right["suffix"] is None
    between = SURE_CUT.split(left["prefix" if no_cut_left else "suffix"] + right["prefix"])
    prefix = between.pop(0) if no_cut_left else left["prefix"]
    suffix = right["suffix"] if not no_cut_right else between.pop() if between else None
    parts = [left, one(known.closed([list(filter(None, between))])), right]
    pairs, times = added(*(np.concatenate([np.array(p[n], np.int64) for p in parts]) for n in ("pairs", "times")))
    sums = {n: sum(p[n] for p in parts) for n in ("n_a", "n_b", "n_groups", "n_links")}
    return {"prefix": prefix, "suffix": suffix, "groups": "".join(p["groups"] for p in parts), **sums, "whole": all(p["whole"] for p in parts), "pairs": pairs, "times": times}


def one(columns: dict) -> dict:
    """The only row of ``CLOSED`` columns."""
    return {n: v[0].values.to_numpy() if isinstance(v, pa.ListArray) else v[0].as_py() if isinstance(v, pa.Array) else v[0] for n, v in columns.items()}


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, id: str = "doc_id", text: str = "text", range_size: int = RANGE) -> DataFrame:
    """Per row of ``docs``: how the tokens of two tokenizers match in its text.

    The first tokenizer is a byte-level file that reads the text after a blank,
    the second a piece model that adds the blank itself; strings of special tokens
    inside texts are plain text.  Returns ``id``; ``n_a`` and ``n_b`` tokens;
    ``n_groups``; ``n_links``, all pairs of tokens in one group; ``groups``, all
    groups as ``a1,a2|b1;a3|b2,b3``; and the linked pairs of ids in ``pairs``, as
    ``a * 2**ID_BITS + b``, with how often each is linked in ``times``.

    Texts that are null or empty, or that either tokenizer changes, have no tokens:
    zeros and empty ``groups`` and lists.  Every row counts, repeated ones too.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(piece_path, "rb") as file:
        sent = spark.sparkContext.broadcast((tokenizer_text(byte_level_path), file.read()))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    told = f"row long, id {kind}, " + ", ".join(f"{n} {t}" for n, t in CLOSED.items())

    def batch_of(columns: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns[f.name] if isinstance(columns[f.name], pa.Array) else pa.array(columns[f.name], f.type) for f in schema], schema=schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    closed_schema = to_arrow_schema(spark.createDataFrame([], told).schema)
    part_schema = to_arrow_schema(spark.createDataFrame([], f"{told}, part long, prefix string, suffix string").schema)

    def whole_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = alignments(*sent.value)
        for batch in steps(batches):
            texts = batch["text"].to_pylist()
            found = known.closed([SURE_CUT.split(f" {t}") if t else [] for t in texts])
            yield batch_of({"row": batch["row"], "id": batch["id"], **found}, closed_schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, id_, text_ in zip(*(batch[c] for c in ("row", "id", "text"))):
                whole = f" {text_.as_py()}"
                ranges = [whole[at : at + range_size] for at in range(0, len(whole), range_size)]
                yield pa.RecordBatch.from_arrays([pa.repeat(row, len(ranges)), pa.repeat(id_, len(ranges)), pa.array(ranges), pa.array(range(len(ranges)), pa.int64())], names=["row", "id", "text", "part"])

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = alignments(*sent.value)
        for batch in steps(batches):
            prefix, stretches, suffix = zip(*map(fragment, batch["text"].to_pylist()))
            yield batch_of({"row": batch["row"], "id": batch["id"], "part": batch["part"], "prefix": prefix, "suffix": suffix, **known.closed(list(stretches))}, part_schema)

    def join(table: pa.Table) -> pa.Table:
        known = alignments(*sent.value)
        first, *others = table.sort_by("part").to_pylist()
        result = first
        for other in others:
            result = merged(result, other, known)
        result |= {"row": first["row"], "id": first["id"], "part": first["part"] // JOINED}
        return pa.Table.from_batches([batch_of({n: [v] for n, v in result.items()}, part_schema)])

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = alignments(*sent.value)
        # Both ends of a text are sure cuts.
        edge = {"prefix": "", "suffix": "", **one(known.closed([[]]))}
        for batch in batches:
            for row in batch.to_pylist():
                whole = merged(merged(edge, row, known), edge, known)
                yield batch_of({n: [{**row, **whole}[n]] for n in closed_schema.names}, closed_schema)

    long = F.length("text") > range_size
    most = rows.agg(F.max(F.length("text"))).first()[0] or 0
    aligned = rows.where(~long).mapInArrow(whole_texts, told)
    if most > range_size:
        spread = rows.where(long).mapInArrow(cut, f"row long, id {kind}, text string, part long").repartition("row", "part")
        parts = spread.mapInArrow(fragments, f"{told}, part long, prefix string, suffix string")
        left = most // range_size + 1
        while left > 1:
            parts = parts.groupBy("row", F.floor(F.col("part") / JOINED)).applyInArrow(join, parts.schema)
            left = -(-left // JOINED)
        aligned = aligned.unionByName(parts.mapInArrow(close, told))
    # A text that a tokenizer changes anywhere has no tokens at all.
    kept = lambda n, nothing: F.when(F.col("whole"), F.col(n) if isinstance(n, str) else n).otherwise(nothing)
    empty = F.array().cast("array<bigint>")
    aligned = aligned.select("id", kept(F.rtrim("groups", F.lit(";")), F.lit("")).alias("groups"), *[kept(n, F.lit(0)).alias(n) for n in ("n_a", "n_b", "n_groups", "n_links")], *[kept(n, empty).alias(n) for n in ("pairs", "times")])
    return aligned.withColumnRenamed("id", id)


def with_link_counts(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Rows of :func:`align_tokens` with ``n_best`` and ``count_sum`` in place of ``pairs`` and ``times``.

    A pair of ids counts the rows that hold it linked.  ``count_sum`` adds these
    counts over all links; ``n_best`` is the number of links whose count is the
    highest of any pair with the same first id.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens", "zstd")
    counts = stored(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("texts")), "pair-counts")
    first_id = F.shiftright("pair", ID_BITS).cast("int").alias("a")
    # One row per id of the first vocabulary.
    highest = F.broadcast(counts.groupBy(first_id).agg(F.max("texts").alias("highest")))
    # Most pairs stand in a single text and need no row of their own.
    shared = counts.where("texts > 1")
    shared = F.broadcast(shared) if shared.count() <= broadcast_pairs else shared
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    links = links.join(shared, "pair", "left").select("row", first_id, "times", F.coalesce("texts", F.lit(1)).alias("texts")).join(highest, "a")
    sums = links.groupBy("row").agg(F.sum(F.when(F.col("texts") == F.col("highest"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("texts")).alias("count_sum"))
    kept = [F.col(f"`{c}`") for c in aligned.columns if c not in ("pairs", "times")]
    return rows.join(sums, "row", "left").select(*kept, *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_best", "count_sum")])
