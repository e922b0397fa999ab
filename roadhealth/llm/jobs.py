"""The corpus operators with production settings, one function per job over a folder of tables.

Every job takes ``(spark, tables_dir)``, reads its whole table and returns one row per item described in
its docstring.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadhealth.llm.byte_pairs import decode_ids, encode_texts
from roadhealth.llm.collocations import collocations
from roadhealth.llm.licences import find_licences, known_digests
from roadhealth.llm.maxscore import quantised, top_k
from roadhealth.llm.mixing import cyclic_targets, mix_to_targets
from roadhealth.llm.near_duplicates import near_duplicate_groups
from roadhealth.llm.packing import pack, tokenize_pieces
from roadhealth.llm.quality import quality_verdicts
from roadhealth.llm.ranking import ranked_documents
from roadhealth.llm.repeats import repeated_passages
from roadhealth.llm.secrets import BASE_KINDS, scan_secrets, span_list
from roadhealth.llm.sharding import hilbert_shards
from roadhealth.llm.text import count_words, text_or_empty
from roadhealth.sources import read_table
from roadhealth.workspace import materialize

SHARDS = 16
SEQUENCE_TOKENS = 2048


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: word, symbol, repeated-line and repeated-window counts, and whether the rules keep it."""
    return quality_verdicts(read_table(spark, tables_dir, "documents"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: candidate secrets by kind, how many look live, and where they are.

    A document's source is taken as its owner, and the source's part in one language as its repository.
    """
    documents = read_table(spark, tables_dir, "documents")
    repository = F.struct("source", "lang")
    found = scan_secrets(documents, F.col("source"), repository)
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
        span_list(F.filter("spans", lambda s: s["live"])).alias("live_spans"),
    )


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in 16 shards that follow a Hilbert curve over source, language and size.

    Shards hold equal numbers of rows (law ``rows``); documents of one cell are ordered by their text's
    checksum, so copies lie side by side.
    """
    text = F.encode(text_or_empty("text"), "UTF-8")
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = hilbert_shards(rows, ["source", "lang", "size"], ["text_crc32", "doc_id"], SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of its 5-word shingles and the smallest document it is linked with."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.col("n_ngrams").alias("n_shingles"), F.col("component").alias("component_id"))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of words that repeat 50-word passages of earlier ones, and a digest of the rest."""
    cut = repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.lower(F.hex("kept_digest")).alias("kept_sha256"), "removed")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the words that a mix of 150% of the corpus takes, sources weighing 5, 2 and 1 in turn."""
    documents = read_table(spark, tables_dir, "documents")
    return source_mix(documents).withColumnRenamed("key", "doc_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's token pieces in sequences of at most 2048 tokens.

    Uses the tokenizer file ``word_bpe_49k.json`` in the folder that the environment variable
    ``TOKENIZER_DIR`` names on the driver.
    """
    return packed_pieces(read_table(spark, tables_dir, "documents"))


def source_mix(documents: DataFrame) -> DataFrame:
    """The production mix: weights 5, 2, 1 over the sources in order, 150% of all words, no document over twice."""
    sizes = materialize(
        documents.select(F.col("doc_id").alias("key"), "source", count_words(F.col("text")).alias("size"), F.lit(1.0).alias("prior")),
        "sizes",
    )
    return mix_to_targets(sizes, cyclic_targets(sizes, (5, 2, 1), share=1.5, cap=2.0), cap=2.0)


def packed_pieces(documents: DataFrame) -> DataFrame:
    """The production packing, with a checksum in place of each piece's token ids."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = tokenize_pieces(documents, tokenizer, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(materialize(pieces, "pieces"), ["doc_id", "piece"], SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches, by inner product of the vectors times 256, of every 50th vector."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), quantised("embedding").alias("vector")
    )
    found = top_k(vectors, F.col("id") % 50 == 0, k=5)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")


def licence_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the licence it is, and the licence notices that stand in it as paragraphs or lines."""
    return find_licences(read_table(spark, tables_dir, "documents"), known_digests(spark))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 phrases of 2 to 3 words that exceed chance the most, found 10 times or more."""
    return collocations(read_table(spark, tables_dir, "documents"))


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of its byte-level BPE tokens, their digest and that of the text decoded from them.

    Uses the rank file ``byte_bpe_multi_50k.tiktoken`` in the folder that the environment variable
    ``TOKENIZER_DIR`` names on the driver.
    """
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    decoded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, by weighted terms."""
    found = ranked_documents(read_table(spark, tables_dir, "benchmark"), read_table(spark, tables_dir, "documents"))
    return found.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
