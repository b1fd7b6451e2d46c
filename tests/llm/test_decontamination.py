"""Benchmark passages of every length inside other text; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from aerolog.llm.decontamination import find_benchmark_passages


def found(spark, docs, items):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = find_benchmark_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), benchmark).collect()
    return {(r["doc_id"], r["item_id"]): (r["first_word"], r["n_words"], r["edits"]) for r in rows}


@pytest.mark.parametrize("edited", [False, True])
def test_items_of_every_length_are_found_inside_other_text(spark, edited):
    rnd = random.Random(11)
    vocabulary = ["".join(rnd.choices("abcdefghij", k=7)) for _ in range(5000)]
    items, docs = [], []
    for k in range(400):
        own = rnd.sample(vocabulary, 5 + k % 20)
        items.append(" ".join(own))
        if edited:
            for place in rnd.sample(range(len(own)), len(own) // 5):
                own[place] = "edited"
        docs.append(" ".join(rnd.choices(vocabulary, k=30) + own + rnd.choices(vocabulary, k=30)))
    got = found(spark, docs, items)
    assert set(got) == {(k, k) for k in range(400)}
    assert edited or all(got[k, k] == (30, 5 + k % 20, 0) for k in range(400))


def test_a_passage_cut_at_the_start_of_a_text_begins_there(spark):
    assert found(spark, ["zero", "two three four five six", "seven"], ["one two three four five"]) == {(1, 0): (0, 4, 1)}


def test_short_items_and_items_without_blanks_are_found(spark):
    items = ["What is 2+2?", "水在标准大气压下的沸点是多少度", "น้ำเดือดที่อุณหภูมิเท่าใด", "?!", "日本の首都はどこですか。"]
    docs = ["Tell me: what is 2 + 2", "what is 2+3?", "问题：水在标准大气压下的沸点是几度？答案", "ถามน้ำเดือดที่อุณหภูมิเท่าใดครับ", "「日本の首都は、どこですか」と聞いた", "?!"]
    assert set(found(spark, docs, items)) == {(0, 0), (2, 1), (3, 2), (4, 4)}
