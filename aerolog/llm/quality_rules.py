"""Rules on whole texts, run as a cascade that stops at the first rule a text breaks.

What each rule costs and how many texts it rejects is estimated on a sample; the
rules then run in the order of rejections per second, each only on texts that
passed those before it.  The order changes the time it takes, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.text import Words, mix, steps, words

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

#: In a text with fewer lines, a repeated one says little.
LEAST_LINES = 10

#: Texts on which the rules are timed; nothing else depends on them.
SAMPLE_ROWS = 2_000
#: The longest text among them, so that the driver gets a bounded amount.
SAMPLE_LENGTH = 100_000


class Measures:
    """Counts over the whole texts of a batch, each worked out when first asked for."""

    def __init__(self, texts: pa.Array):
        # ``_batch`` has the measures of the whole batch, where these are of some of its texts.
        self._texts, self._known, self._batch = texts, {}, None
        self._rows = np.arange(len(texts))

    def __len__(self) -> int:
        return len(self._rows)

    def only(self, rows: np.ndarray) -> Measures:
        """The measures of some of the texts: known ones are kept, new ones worked out on these alone."""
        if "lines" in self._known:
            self.n_lines
        some = Measures(self._texts)
        some._batch, some._rows = self._batch or self, self._rows[rows]
        some._known = {k: v[rows] for k, v in self._known.items() if k not in ("w", "content", "lines")}
        return some

    def __getattr__(self, name: str) -> np.ndarray:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._known:
            self._known[name] = getattr(self, f"_{name}")()
        return self._known[name]

    def _w(self) -> Words:
        return words(self._texts if self._batch is None else self._texts.take(pa.array(self._rows)))

    def _content(self) -> tuple[np.ndarray, list[int]]:
        """The bytes of the texts in a row, and the bounds of each."""
        if self._batch is None:
            return self.w.data, self.w.bounds.tolist()
        data, bounds = self._batch.content
        texts = [data[bounds[i] : bounds[i + 1]] for i in self._rows.tolist()]
        return np.concatenate([data[:0], *texts]), [0, *accumulate(map(len, texts))]

    def _n_words(self) -> np.ndarray:
        return np.diff(self.w.first)

    def _per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many of the marked bytes of ``content`` each text has."""
        return np.fromiter((np.count_nonzero(marks[a:b]) for a, b in pairwise(self.content[1])), np.int64, len(self))

    def _word_chars(self) -> np.ndarray:
        """Code points in words: their bytes but for continuation bytes."""
        starts = np.concatenate([[0], np.cumsum((self.w.data & 0xC0) != 0x80, dtype=np.int64)])
        each = starts[self.w.end] - starts[self.w.start]
        sums = np.concatenate([[0], np.cumsum(each)])
        return sums[self.w.first[1:]] - sums[self.w.first[:-1]]

    def _n_symbols(self) -> np.ndarray:
        return self._per_text(SYMBOLS[self.content[0]])

    def _n_upper(self) -> np.ndarray:
        data = self.content[0]
        return self._per_text((data >= 65) & (data <= 90))

    def _n_letters(self) -> np.ndarray:
        data = self.content[0]
        low = data | 0x20
        return self._per_text(((low >= 97) & (low <= 122)) | (data >= 0xC0))

    def _lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, text) of each line with a word."""
        w = self.w
        cuts = np.flatnonzero(w.data == 10)
        start = np.sort(np.concatenate([w.bounds[:-1], cuts + 1]))
        end = np.sort(np.concatenate([cuts, w.bounds[1:]]))
        doc = np.sort(np.concatenate([np.arange(len(self.n_words)), np.searchsorted(w.bounds, cuts, "right") - 1]))
        has_word = np.searchsorted(w.start, end, "left") > np.searchsorted(w.start, start, "left")
        return start[has_word], end[has_word], doc[has_word]

    def _n_lines(self) -> np.ndarray:
        return np.bincount(self.lines[2], minlength=len(self.n_words))

    def _n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        start, end, doc = self.lines
        _, first = np.unique(mix(self.w.hashes(start, end) + doc.astype(np.uint64)), return_index=True)
        again = np.ones(len(doc), bool)
        again[first] = False
        return np.bincount(doc[again], minlength=len(self.n_words))

    def _n_repeat_words(self) -> np.ndarray:
        """Words in runs of three that occur twice or more in their text."""
        w, n = self.w, len(self.w.start)
        if n < 3:
            return np.zeros(len(self.n_words), np.int64)
        h = w.hashes()
        runs = mix(mix(mix(h[:-2] + w.doc[:-2].astype(np.uint64)) + h[1:-1]) + h[2:])
        at = np.flatnonzero(w.doc[:-2] == w.doc[2:])
        _, which, times = np.unique(runs[at], return_inverse=True, return_counts=True)
        at = at[times[which] > 1]
        repeated = np.zeros(n, bool)
        for k in range(3):
            repeated[at + k] = True
        return np.bincount(w.doc[repeated], minlength=len(self.n_words))


@dataclass(frozen=True)
class Rule:
    """``breaks`` says for each text of a batch whether it breaks the rule."""

    name: str
    breaks: Callable[[Measures], np.ndarray]


#: A text that breaks one of these is no prose worth training on.
RULES = (
    Rule("many symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("mostly capitals", lambda m: 2 * m.n_upper > np.maximum(m.n_letters, 1)),
    Rule("words too long or short", lambda m: (m.word_chars > 20 * m.n_words) | (m.word_chars < 2 * m.n_words)),
    Rule("many repeated lines", lambda m: (m.n_lines >= LEAST_LINES) & (3 * m.n_dup_lines > m.n_lines)),
)


def cascade_order(reached: Measures, rules: Sequence[Rule]) -> list[Rule]:
    """The rules by texts rejected per second, the most first.

    ``reached`` has the texts that come to the rules and what is known of them by
    then, so only a rule's own work is timed.
    """
    rates = []
    for rule in rules:
        fresh = reached.only(np.arange(len(reached)))
        began = time.perf_counter()
        rejected = int(np.count_nonzero(rule.breaks(fresh)))
        rates.append((rejected + 1) / max(time.perf_counter() - began, 1e-9))
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -rates[i])]


def cascade(measures: Measures, passed: np.ndarray, rules: Sequence[Rule]) -> np.ndarray:
    """Which texts pass: those ``passed`` so far that break no rule.

    A rule sees only the texts that passed the ones before it.
    """
    left = np.flatnonzero(passed)
    measures = measures.only(left)
    for rule in rules:
        if not len(left):
            break
        fine = ~rule.breaks(measures)
        if not fine.all():
            left, measures = left[fine], measures.only(np.flatnonzero(fine))
    passed = np.zeros(len(passed), bool)
    passed[left] = True
    return passed


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, least_words: int = 50, most_repeated_percent: int = 50, text: str = "text") -> DataFrame:
    """``docs`` with counts over each whole text and whether the text is ``kept``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than ``least_words`` words, or more
    than ``most_repeated_percent`` of them in repeated runs of three) and
    ``kept``: the text passed that and every rule.  Words are runs of characters
    but blanks and U+0009 to U+000D; a null or empty text has none.  Every row
    stays; columns with one of these names are replaced.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    kept = [c for c in docs.columns if c not in (*counts, "base_failed", "kept")]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept])

    def base(m: Measures) -> np.ndarray:
        return (m.n_words < least_words) | (100 * m.n_repeat_words > most_repeated_percent * m.n_words)

    # Unlike an Arrow one, a plain collect of a limit reads only as many partitions as it needs.
    sample = rows.select(F.col(f"`{text}`").alias("t")).where(f"length(t) <= {SAMPLE_LENGTH}").limit(SAMPLE_ROWS).collect()
    sampled = Measures(pa.array([r.t for r in sample], pa.string()))
    for c in counts:
        getattr(sampled, c)
    ordered = cascade_order(sampled.only(np.flatnonzero(~base(sampled))), rules)
    schema = rows.withColumns({c: F.lit(0).cast("long") for c in counts} | {"base_failed": F.lit(True), "kept": F.lit(True)}).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, text):
            texts = batch.column(text)
            m = Measures(texts)
            found = [getattr(m, c).astype(np.int64) for c in counts]
            failed = base(m)
            passed = cascade(m, ~failed, ordered)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found), pa.array(failed), pa.array(passed)], names=[*kept, *counts, "base_failed", "kept"])

    return rows.mapInArrow(judge, schema)
