"""Find passages of benchmark items in documents, edits included.

Comparing edit distances everywhere is too slow.  But when an item is cut into one
part more than it may have edits, every passage within reach holds one of the parts
word for word.  So runs of words that equal a part are looked up, and only the
passages around them are checked by their true edit distance: nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aerolog.llm.text import PUNCTUATION_BREAKS, mix, steps, words

#: A longer part is looked up by this many words of it.
PART_WORDS = 5
#: Items that are searched for in one pass over the documents.
ITEMS_AT_ONCE = 20_000
#: Words of passages that are compared at once.
WORDS_AT_ONCE = 500_000
#: A character of a script that is written without blanks, with its marks; each counts as a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]\p{M}*)"
#: Blanks and punctuation beyond ASCII.
SIGNS = r"[\x{A0}-\x{A9}\x{AB}-\x{B1}\x{B4}\x{B6}-\x{B8}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3004}\x{3008}-\x{3020}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]+"

_FILTER_BITS = 22


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(first word of each text and the end, hash of each word), without case and punctuation."""
    spaced = pc.replace_substring_regex(pc.replace_substring_regex(texts, SIGNS, " "), UNSPACED, r" \1 ")
    w = words(pc.utf8_lower(spaced), PUNCTUATION_BREAKS)
    return w.first, w.hashes()


def runs(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(size, hash of the run of ``size`` words from each word on) for sizes up to PART_WORDS."""
    rolled = mix(hashes)
    for size in range(1, PART_WORDS + 1):
        yield size, rolled
        rolled = mix(rolled[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:])


def _filter(keys: np.ndarray) -> np.ndarray:
    """Marks the leading bits of ``keys``."""
    marked = np.zeros(1 << _FILTER_BITS, bool)
    marked[keys >> np.uint64(64 - _FILTER_BITS)] = True
    return marked


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return marks[keys >> np.uint64(64 - _FILTER_BITS)]


@dataclass
class Items:
    """Benchmark items as word hashes between ``first``."""

    ids: list
    first: np.ndarray
    hashes: np.ndarray


class Searcher:
    """Looks for the items in batches of texts."""

    def __init__(self, items: Items, similarity: float):
        self.items, self.sizes = items, np.diff(items.first)
        self.edits = (self.sizes * (1 - similarity) + 1e-9).astype(np.int64)
        parts = self.edits + 1
        item = np.repeat(np.arange(len(parts)), parts)
        nth = np.arange(len(item)) - np.repeat(np.cumsum(parts) - parts, parts)
        ahead = nth * self.sizes[item] // parts[item]
        size = np.minimum((nth + 1) * self.sizes[item] // parts[item] - ahead, PART_WORDS)
        self.parts = {}
        for n, rolled in runs(items.hashes):
            own = np.flatnonzero(size == n)
            if len(own):
                keys = rolled[items.first[item[own]] + ahead[own]]
                order = np.argsort(keys, kind="stable")
                self.parts[n] = _filter(keys), keys[order], item[own][order], ahead[own][order]
        self.salt = mix(np.arange(1, len(parts) + 1, dtype=np.uint64))
        self.own_words = _filter(mix(items.hashes ^ np.repeat(self.salt, self.sizes)))

    def find(self, first: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Rows of text, item, first word, words and edits: the best match of each item in each text."""
        text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
        hits = [np.zeros((3, 0), np.int64)]
        for n, rolled in runs(hashes):
            if n not in self.parts:
                continue
            marks, keys, item, ahead = self.parts[n]
            at = np.flatnonzero(_marked(marks, rolled))
            at = at[text_of[at] == text_of[at + n - 1]]
            low, high = np.searchsorted(keys, rolled[at], "left"), np.searchsorted(keys, rolled[at], "right")
            times = high - low
            rows = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            at = np.repeat(at, times)
            hits.append(np.stack([text_of[at], item[rows], at - ahead[rows]]))
        text, item, start = _first_of_equals(np.concatenate(hits, axis=1), 3)
        found = [np.zeros((5, 0), np.int64)]
        for n in np.unique(self.sizes[item]):
            same = np.flatnonzero(self.sizes[item] == n)
            at_once = max(1, WORDS_AT_ONCE // int(n))
            for k in range(0, len(same), at_once):
                some = same[k : k + at_once]
                found.append(self._verify(text[some], item[some], start[some], first, hashes))
        # By text and item, the fewest edits first and then the first word.
        text, item, edits, begin, length = _first_of_equals(np.concatenate(found, axis=1), 2)
        return np.stack([text, item, begin, length, edits])

    def _verify(self, text: np.ndarray, item: np.ndarray, start: np.ndarray, first: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Rows of text, item, edits, first word and words of the matches among passages of items of one size."""
        n, edits = self.sizes[item[0]], self.edits[item[0]]
        # The passage may begin `edits` words early and end as many late.
        columns = start[:, None] - edits + np.arange(n + 2 * edits)
        inside = (columns >= first[text][:, None]) & (columns < first[text + 1][:, None])
        window = hashes[np.clip(columns, 0, len(hashes) - 1)]
        # A passage without enough of the item's words cannot be within reach.
        likely = (_marked(self.own_words, mix(window ^ self.salt[item][:, None])) & inside).sum(1) >= n - edits
        text, item, start, window, inside = text[likely], item[likely], start[likely], window[likely], inside[likely]
        pattern = self.items.hashes[self.items.first[item][:, None] + np.arange(n)]
        distance, length, end = nearest(pattern, window, inside)
        near = distance <= edits
        return np.stack([text, item, distance, start - edits + end - length - first[text], length])[:, near]


def _first_of_equals(table: np.ndarray, keys: int) -> np.ndarray:
    """The columns of ``table`` in order, only the first of those with equal leading ``keys`` numbers."""
    table = table[:, np.lexsort(table[::-1])]
    new = np.ones(table.shape[1], bool)
    new[1:] = (table[:keys, 1:] != table[:keys, :-1]).any(0)
    return table[:, new]


def nearest(patterns: np.ndarray, windows: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row the least edit distance of its pattern to any part of its window, and that part's length and end.

    Words that are not ``inside`` belong to no part.
    """
    rows, width = windows.shape
    column = np.arange(width + 1)
    # A cell holds distance * 2**20 + where its part begins, so one minimum keeps both.
    scale = 1 << 20
    cell = np.broadcast_to(column, (rows, width + 1)).astype(np.int64)
    other = np.where(inside, scale, scale * (patterns.shape[1] + 1))
    for word in patterns.T:
        cost = np.where((windows == word[:, None]) & inside, 0, other)
        new = cell + scale
        new[:, 1:] = np.minimum(new[:, 1:], cell[:, :-1] + cost)
        cell = np.minimum.accumulate(new - column * scale, axis=1) + column * scale
    end = np.argmin(cell // scale, axis=1)
    value = cell[np.arange(rows), end]
    return value // scale, end - value % scale, end


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, edits, similarity) for each item found in a document.

    A passage matches when at most ``1 - similarity`` of the item's words are
    inserted, deleted or replaced; case and punctuation do not count.  Each pair
    has one row, the best passage (the first of equals), and none is missed.
    In scripts without blanks each character is a word.  Items too short for an
    edit match word for word.  Texts without words match nothing; repeated
    documents each match; items with equal text are all named.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    types = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {types[0]}, item_id {types[1]}, first_word long, n_words long, edits long, similarity double"
    results, block = [], []

    def search(rows: list) -> DataFrame | None:
        first, hashes = word_hashes(pa.array([r["text"] for r in rows], pa.string()))
        filled = [k for k in range(len(rows)) if first[k + 1] > first[k]]
        if not filled:
            return None
        items = Items([rows[k]["item_id"] for k in filled], np.concatenate([[0], np.cumsum(np.diff(first)[filled])]), np.concatenate([hashes[first[k] : first[k + 1]] for k in filled]))
        sent = spark.sparkContext.broadcast(items)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = None
            for batch in steps(batches):
                searcher = searcher or Searcher(sent.value, similarity)
                text, item, start, length, edits = searcher.find(*word_hashes(batch["text"]))
                if len(text):
                    sizes = searcher.sizes[item]
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(text)), pa.array([searcher.items.ids[i] for i in item], batch_type), pa.array(start), pa.array(length), pa.array(edits), pa.array(1 - edits / sizes)], names=["doc_id", "item_id", "first_word", "n_words", "edits", "similarity"])

        return docs.select("doc_id", "text").mapInArrow(find, schema)

    from pyspark.sql.pandas.types import to_arrow_type

    batch_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    # The driver holds one block of items at a time.
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append(row)
        if len(block) == ITEMS_AT_ONCE:
            results.append(search(block))
            block = []
    results.append(search(block) if block else None)
    results = [r for r in results if r is not None] or [spark.createDataFrame([], schema)]
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
