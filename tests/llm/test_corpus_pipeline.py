"""The pipeline's stages on small made-up documents."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from aerolog.llm import queries, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_prose(seed: int, words: int = 80) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefghij", k=rnd.randint(3, 8))) for _ in range(words))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, "x", len(t or "")) for i, t in rows], SCHEMA)


def test_one_document_of_each_group_stays(spark):
    a, b, c, d, e, f = map(made_up_prose, range(6))
    docs = documents(spark, [(1, a), (2, a + " end"), (3, b), (3, b), (None, c), (None, c), (None, d), (None, None), (4, None), (5, ""), (6, e), (6, f)])
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    got = [(r["doc_id"], r["text"]) for r in left.collect()]
    assert sorted(got, key=str) == sorted([(1, a), (3, b), (None, c), (None, d), (None, None), (4, None), (5, ""), (6, e), (6, f)], key=str)


def test_documents_with_a_benchmark_passage_go(spark, tmp_path):
    item = made_up_prose(9, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(1, made_up_prose(1)), (2, f"{made_up_prose(2)} {item.upper()}. {made_up_prose(3)}"), (3, None), (None, item)])
    left = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {1, 3}


def test_rules_keep_prose_and_drop_short_and_symbol_texts(spark):
    docs = documents(spark, [(1, made_up_prose(1)), (2, "too short"), (3, None), (4, made_up_prose(4).replace(" ", " # "))])
    left = corpus_pipeline.drop_rule_breakers(spark, docs, "")
    assert left.columns == docs.columns
    assert [r["doc_id"] for r in left.collect()] == [1]


def test_rules_drop_texts_with_many_repeated_lines(spark):
    def text(lines, copies):
        return "\n\n".join(made_up_prose(i, 20) + ("\nread more" if i < copies else "") for i in range(lines))

    docs = documents(spark, [(1, text(12, 0)), (2, text(12, 12)), (3, text(4, 4)), (4, text(12, 5))])
    assert {r["doc_id"] for r in corpus_pipeline.drop_rule_breakers(spark, docs, "").collect()} == {1, 3, 4}


def test_packing_ends_with_the_tokens_of_every_document(spark, tmp_path):
    docs = documents(spark, [(i, made_up_prose(i, 900 * i)) for i in range(8)] + [(8, None)])
    library = tokens.load_tokenizer(tokens.tokenizer_text(queries.tokenizer_path("word_bpe_49k.json")))
    found = {}
    for row in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert len(ids) == sum(p["length"] for p in row["pieces"]) <= 4096
        found |= {(p["doc_id"], p["piece"]): ids[p["offset"] : p["offset"] + p["length"]] for p in row["pieces"]}
    for r in docs.collect():
        own = [i for key in sorted(k for k in found if k[0] == r["doc_id"]) for i in found[key]]
        assert own == [*library.encode(r["text"] or "", add_special_tokens=False).ids, queries.END_ID]

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    places = queries.packed_sequence_places(spark, str(tmp_path))
    assert places.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert {(r["doc_id"], r["piece"]) for r in places.collect()} == set(found)
