"""Aligned tokens against a plain reading of whole texts, in one range and in many."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from aerolog.llm.token_alignment import Alignments, align_tokens, byte_level_strings, with_link_counts
from aerolog.llm.tokens import tokenizer_text

# Made up for the test: odd blanks, marks that tokenizers change, tokens written out as text.
TEXTS = [
    "the plane lands", "the plane lands", "The planes landed, late.", "a▁b c", " ", "", None, "\n\n x\t y \n",
    "<|endoftext|></s> <0x41> don't \x1c a\x85 b　 c", "x" * 900 + "好的我们在一起" * 90, "trail  \n \n", "\x00 a 👩‍👩‍👧",
    "late again and again " * 120,
]


def paths() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def expected(texts: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(paths()[0]), SentencePieceProcessor(model_file=paths()[1])
    first.encode_special_tokens = True
    byte, strings = byte_level_strings(), {i: t for t, i in first.get_vocab().items()}
    found, texts_with = [], Counter()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        pieces = [second.id_to_piece(i) for i in b]
        ours = [bytes(byte[c] for c in strings[i]) for i in a]
        theirs = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        groups = []
        if text and b"".join(ours) == b"".join(theirs) == f" {text}".encode():
            i = j = at = at_b = 0
            group = ([], [])
            while i < len(a) or j < len(b):
                if at <= at_b and i < len(a):
                    group[0].append(a[i])
                    at += len(ours[i])
                    i += 1
                else:
                    group[1].append(b[j])
                    at_b += len(theirs[j])
                    j += 1
                if at == at_b:
                    groups.append(group)
                    group = ([], [])
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        texts_with.update(links.keys())
        found.append((groups, links))
    highest = defaultdict(int)
    for (x, _), n in texts_with.items():
        highest[x] = max(highest[x], n)
    return [(
        sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), links.total(),
        sum(n for pair, n in links.items() if texts_with[pair] == highest[pair[0]]),
        sum(n * texts_with[pair] for pair, n in links.items()),
        ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups),
    ) for groups, links in found]


@pytest.mark.parametrize("range_size,broadcast_pairs", [(50_000, 1_000_000), (37, 0)])
def test_alignment_equals_whole_text_reading(spark, range_size, broadcast_pairs):
    docs = spark.createDataFrame([(t, n, "x") for n, t in enumerate(TEXTS)], "text string, doc_id long, pairs string")
    found = with_link_counts(align_tokens(docs, *paths(), range_size=range_size), broadcast_pairs)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert [tuple(r) for r in found.orderBy("doc_id").select(columns).collect()] == expected(TEXTS)


def test_rows_that_share_an_id_or_have_none_stay_apart(spark):
    docs = spark.createDataFrame([(1, "one"), (1, "one two"), (None, "one")], "doc_id long, text string")
    found = with_link_counts(align_tokens(docs, *paths())).collect()
    assert sorted((str(r.doc_id), r.n_groups, r.count_sum) for r in found) == [("1", 1, 3), ("1", 2, 4), ("None", 1, 3)]


def test_no_documents(spark):
    assert with_link_counts(align_tokens(spark.createDataFrame([], "doc_id long, text string"), *paths())).collect() == []


def test_plain_stretches_are_cut_without_the_tokenizer_and_match_it():
    rnd = random.Random(3)
    signs = [*map(chr, range(33, 127)), *"ÀÉÖÞßàéöÿ", "'s", "'ll", "'LL", "<|endoftext|>", "word"]
    stretches = [[rnd.choice(" \n") + "".join(rnd.choices(signs, k=rnd.randint(1, 12))) for _ in range(5)] for _ in range(500)]
    byte_level, pieces = paths()
    with open(pieces, "rb") as file:
        files = tokenizer_text(byte_level), file.read()
    library, alone = Alignments(*files), Alignments(*files)
    library.known_cuts = False
    alone.first = SimpleNamespace(model=alone.first.model)
    expected, got = library.closed(stretches), alone.closed(stretches)
    assert all(np.array_equal(got[n], expected[n]) if isinstance(got[n], np.ndarray) else got[n].equals(expected[n]) for n in expected)
    assert got["whole"].all()
