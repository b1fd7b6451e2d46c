"""Jobs over the text tables of a data folder, one function of (spark, folder) each."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.decontamination import find_benchmark_passages
from aerolog.llm.jaccard_join import link_similar_documents
from aerolog.llm.packing import pack, packed_sequences, piece_places, token_pieces
from aerolog.llm.passage_attention import fit_on, score_documents
from aerolog.llm.perspectives import rotate_perspectives
from aerolog.llm.quality_rules import apply_quality_rules
from aerolog.llm.sharding import place_on_shards
from aerolog.llm.similar_vectors import link_similar_vectors
from aerolog.llm.storage import new_folder, stored
from aerolog.llm.token_alignment import align_tokens, with_link_counts
from aerolog.llm.tokens import count_tokens
from aerolog.llm.url_reputation import Rule, judge_urls
from aerolog.llm.vector_codes import compress_vectors
from aerolog.llm.warc import read_archives, write_archives
from aerolog.operators.joins import sized_broadcast

#: A document scored below this is rejected.
LEAST_SCORE = 0.3
#: Tokens that a model reads at once.
CONTEXT_TOKENS = 1024
#: The id that ends a document in packed sequences.
END_ID = 1
SHARDS = tuple(f"shard-{n:03d}" for n in range(256))
URL_RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"), Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id) -> F.Column:
    """A fixed fifth of the documents whose labels no model sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def with_quality_score(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with ``score``, by a model fitted on labelled ones that are not held out."""
    labels = table(spark, folder, "labels").where(~held_out("doc_id")).select("doc_id", F.col("quality").alias("good"))
    return score_documents(docs, fit_on(docs, labels))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score from its text, and whether it passes."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = with_quality_score(spark, docs, folder)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document."""
    return place_on_shards(table(spark, folder, "documents").select("doc_id", "source"), "doc_id", SHARDS)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs."""
    return link_similar_documents(table(spark, folder, "documents"), size=4, percent=85)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens, and whether they exceed what a model reads at once."""
    counted = count_tokens(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_path("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def training_sequences(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The token ids of ``docs`` in full sequences, each with the pieces it holds."""
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer_path("word_bpe_49k.json"), END_ID)
    return packed_sequences(pack(stored(pieces, "token-pieces", "zstd")))


def packed_sequence_places(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training sequences and tell where each piece of each document lies in them."""
    return piece_places(stored(training_sequences(spark, table(spark, folder, "documents")), "sequences", "zstd"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives and list the records read back from them."""
    manifest = write_archives(table(spark, folder, "pages"), new_folder(spark, "page-archives"))
    return read_archives(manifest).drop("url")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by its address alone.

    A page shows the document whose number ends its path, so that document's
    quality label is the page's outcome.
    """
    pages = table(spark, folder, "pages").select("page_id", "url")
    shown = pages.select("url", F.regexp_extract("url", r"/(\d+)(?:\.html|/)?(?:[?#].*)?\z", 1).try_cast("long").alias("doc_id"))
    labels = table(spark, folder, "labels").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    from aerolog.llm.url_reputation import host_of

    outcomes = shown.join(labels, "doc_id").select(host_of(F.col("url")).alias("host"), "good")
    return judge_urls(pages, outcomes, URL_RULES).drop("url")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue from each participant's point of view."""
    return rotate_perspectives(table(spark, folder, "conversations"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of each document and whether it passes all quality rules."""
    return apply_quality_rules(table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document."""
    aligned = align_tokens(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.9, of which the smallest id is kept."""
    linked = link_similar_vectors(table(spark, folder, "embeddings"), least=0.9)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code of four bytes and its error, with the error of its label."""
    coded, books = compress_vectors(table(spark, folder, "embeddings"))
    code = F.concat_ws("", F.transform("entries", lambda e: F.lower(F.lpad(F.hex(e), 2, "0"))))
    rows = coded.select("vec_id", "label", F.when(F.col("entries").isNotNull(), code).alias("code"), F.aggregate("distances", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"))
    of_label = sized_broadcast(rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    digest = sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    return rows.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
