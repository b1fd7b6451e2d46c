"""Token ids and token counts of whole texts, exactly as a tokenizer file gives them.

Most words of a corpus have been seen before.  A text is cut at blanks where the
tokenizer is known to cut as well, each distinct piece is worked out once and
remembered, and texts with blanks for which that is not so go through the
tokenizer whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.text import ASCII_BREAKS, LOWER, steps, words

#: Pieces of text that a task remembers in one generation; it keeps two.
REMEMBERED = 250_000
#: Longer pieces are forgotten after their batch.
LONGEST_REMEMBERED = 64


class Remembered(dict):
    """What is known of pieces of text, in bounded memory.

    When a generation is full a new one starts, and pieces that are met again
    move over from the last one, so common pieces stay.
    """

    def __init__(self):
        super().__init__()
        self.last, self.long = {}, []

    def next_batch(self) -> None:
        for piece in self.long:
            self.pop(piece, None)
        self.long = []
        if len(self) >= REMEMBERED:
            self.last = dict(self)
            self.clear()

    def keep(self, piece: str, value):
        self[piece] = value
        if len(piece) > LONGEST_REMEMBERED:
            self.long.append(piece)
        return value


def tokenizer_text(path: str) -> str:
    """The tokenizer file's content, of a fixed size, to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def load_tokenizer(content: str):
    """The tokenizer; one task is one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content)


class PieceCounts(Remembered):
    """Tokens of each piece of text that follows a blank, worked out when first asked for.

    ``whole`` holds the vocabulary strings proved to encode alone as one token:
    a pre-token among them counts one, and only others are merged.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.split, self.merge = tokenizer, tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.whole = whole_tokens(tokenizer)

    def count(self, text: str) -> int:
        """Tokens of a text or piece, through its pre-tokens."""
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        whole, merge = self.whole, self.merge
        return sum(1 if p in whole else len(merge(p)) for p, _ in self.split(text))

    def __missing__(self, piece: str) -> int:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _BlankRun
        return self.keep(piece, self.last[piece] if piece in self.last else self.count(" " + piece))

    def of_text(self, text: str) -> int:
        first, *rest = text.split(" ")
        if rest and first[-1:].isspace():
            return self.count(text)
        try:
            return self.count(first) + sum(map(self.__getitem__, rest))
        except _BlankRun:
            return self.count(text)


class _BlankRun(Exception):
    """A blank beside other white space, where the cut depends on the run's length."""


def whole_tokens(tokenizer) -> frozenset[str]:
    """The vocabulary strings that the merge rules turn into exactly one token, their own."""
    merge = tokenizer.model.tokenize
    found = []
    for string, number in tokenizer.get_vocab(with_added_tokens=False).items():
        tokens = merge(string)
        if len(tokens) == 1 and tokens[0].id == number:
            found.append(string)
    return frozenset(found)


@lru_cache(2)
def piece_counts(content: str) -> PieceCounts:
    """What this Python process knows of a tokenizer file's pieces, over all its tasks."""
    return PieceCounts(load_tokenizer(content))


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` without ``text``, with ``n_bytes`` and ``into``: UTF-8 bytes and tokens of each whole text.

    For byte-level BPE files whose pre-tokens start with their blank.  No begin,
    end or padding tokens are counted and nothing is cut; special strings inside
    a text count as the library counts them.  Null and empty texts have none.
    Every row is kept, repeated ones too.  Columns named like the two new ones
    are replaced.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(tokenizer_text(tokenizer_path))
    kept = [c for c in docs.columns if c not in (text, "n_bytes", into)]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("__text"))
    schema = rows.select(*[F.col(f"`{c}`") for c in kept], F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias(into)).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in steps(batches, "__text"):
            if counter is None:
                counter = piece_counts(content.value)
            counter.next_batch()
            column = batch.column(batch.num_columns - 1)
            n = np.fromiter((counter.of_text(t.as_py()) for t in column), np.int64, len(column))
            bytes_ = pa.compute.binary_length(column).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], bytes_, pa.array(n)], names=[*kept, "n_bytes", into])

    return rows.mapInArrow(count, schema)


class PieceIds(Remembered):
    """Token ids of each word with what clings to it, as little-endian 32-bit numbers.

    For tokenizers that drop white space: the ids of a text are then those of its
    words in a row.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize
        rules = json.loads(tokenizer.to_str())
        special = [t["content"] for t in rules["added_tokens"]]
        self.known_cuts = (rules["normalizer"], rules["pre_tokenizer"]) == _LOWER_CASE_RUNS and all("<" in s for s in special)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def known(self, pieces: list[str]) -> Iterator[bytes]:
        """The ids of each piece; no piece may be given twice."""
        self.next_batch()
        found = list(map(self.get, pieces))
        self.learn([p for p, ids in zip(pieces, found) if ids is None])
        return (self[p] if ids is None else ids for p, ids in zip(pieces, found))

    def learn(self, pieces: list[str]) -> None:
        """Work out all new pieces together."""
        last, plain, other = self.last, [], []
        for piece in pieces:
            if piece in last:
                self.keep(piece, last[piece])
            elif self.known_cuts and _PLAIN(piece):
                plain.append(piece)
            elif _MARK in piece:
                self.keep(piece, self.encode(piece).tobytes())
            else:
                other.append(piece)
        if plain:
            self.keep_all(plain, *self.merged(plain))
        if other:
            # One call, with a mark between the pieces that none of them holds.
            ids = self.encode(f" {_MARK} ".join([*other, ""]))
            marks = ids == self.encode(_MARK)[0]
            self.keep_all(other, ids[~marks], np.flatnonzero(marks) - np.arange(len(other)))

    def merged(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain pieces in a row, and where those of each end.

        The pieces are cut here, as the tokenizer would, and only merged by it:
        most of its time on a short text goes to tracking where each character was.
        """
        runs = " ".join(_RUNS("\n".join([*pieces, ""]).lower())).encode().decode("latin-1")
        for byte, sign in _BYTE_SIGNS.items():
            runs = runs.replace(byte, sign)
        merge, ids, ends = self.merge, [], []
        for run in runs.split(" "):
            if run == "\n":
                ends.append(len(ids))
            else:
                ids += [token.id for token in merge(run)]
        return np.array(ids, "<u4"), np.array(ends)

    def keep_all(self, pieces: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        data, at = ids.tobytes(), 0
        for piece, end in zip(pieces, (4 * ends).tolist(), strict=True):
            self[piece] = data[at:end]
            at = end
        self.long += [p for p in pieces if len(p) > LONGEST_REMEMBERED]

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts in a row, and where those of each text begin.

        Where the cuts are known, words of plain letters, digits and signs are
        lower-cased and cut into runs of one kind, of which far fewer differ.
        Other words stay whole.
        """
        w = words(texts)
        kinds, data = _KINDS[w.data], w.data.copy()
        inside = kinds != _BREAK
        begins = np.zeros(len(data), bool)
        if self.known_cuts:
            begins[1:] = kinds[1:] != kinds[:-1]
            begins |= kinds == _DIGIT
            accented = np.flatnonzero(data[:-1] == 0xC3) + 1
            whole = np.concatenate([np.flatnonzero(kinds == _OTHER), accented[np.isin(data[accented], (0x97, 0xB7))]])
            whole = np.unique(np.searchsorted(w.start, whole, "right") - 1)
            data = LOWER[data]
            data[accented[data[accented] < 0x9F]] += 0x20
            edges = np.zeros(len(data) + 1, np.int8)
            edges[w.start[whole]] += 1
            edges[w.end[whole]] -= 1
            uncut = edges.cumsum(dtype=np.int8)[:-1] > 0
            data[uncut], begins[uncut] = w.data[uncut], False
        begins[w.start] = True
        begins &= inside
        at = np.flatnonzero(begins)
        ends = np.append(np.flatnonzero(begins[inside]), np.count_nonzero(inside))
        pieces = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(data[inside]))
        return pieces, np.searchsorted(at, w.bounds)

    def of_texts(self, texts: list[str] | pa.Array) -> list[bytes]:
        """The ids of each text."""
        runs, first = self.cut(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        runs = runs.dictionary_encode()
        pieces = runs.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self.known(pieces), pa.large_binary()).take(runs.indices)
        _, ends, data = ids.buffers()
        bounds = np.frombuffer(ends, np.int64)[first].tolist() if len(ids) else [0] * len(first)
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in zip(bounds, bounds[1:])]


@lru_cache(2)
def piece_ids(content: str) -> PieceIds:
    """What this Python process knows of a tokenizer file's ids, over all its tasks."""
    return PieceIds(load_tokenizer(content))


#: A control character that is a token of its own.
_MARK = "\x07"
#: The normalizer and pre-tokenizer of files that lower-case a text and take its runs of letters or signs.
_LOWER_CASE_RUNS = (
    {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]},
)
#: Pieces of ASCII signs and Latin-1 letters, without the sign that special tokens hold.
_PLAIN = re.compile("[!-;=-~À-ÖØ-öø-ÿ]*").fullmatch
#: The same runs in lower-cased plain pieces, and the line ends between these.
_RUNS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\na-z0-9ß-öø-ÿ]+|\n").findall
#: What byte-level vocabularies write for the bytes of these letters that are no visible sign.
_BYTE_SIGNS = {"\x9f": "Ł", "\xa0": "ł", "\xad": "Ń"}
#: Kinds of bytes: what ends a word, letters (with both bytes of Latin-1 ones), digits, signs, and what
#: leaves a word whole: control characters, other scripts, and the signs of special tokens and of "'s".
_BREAK, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[33:127] = [_LETTER if chr(c).isalpha() else _DIGIT if chr(c).isdigit() else _OTHER if chr(c) in "<'" else _SIGN for c in range(33, 127)]
_KINDS[[0xC3, *range(0x80, 0xC0)]] = _LETTER
_KINDS[ASCII_BREAKS] = _BREAK
