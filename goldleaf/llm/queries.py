"""The operators applied to whole tables of a folder, each a function of (spark, folder)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm import chunks, licenses, mixture, packing, pages, perplexity, rules, sharding, simhash, suffixes, tokens, whitening
from goldleaf.llm.tables import written

#: Tokens of a training sequence.
SEQUENCE = 2048
SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The text of a file in the folder that the environment variable TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def word_count(text: str = "text"):
    """How many words a text has, split at ASCII white space."""
    return F.coalesce(F.size(F.array_remove(F.split(F.col(text), rules.SPACES), "")), F.lit(0)).cast("long")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    return pages.main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document it is linked to."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licenses.scan(_table(spark, folder, "documents"))


def chunk_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chunk fingerprint, compared with that of an edited text and of the next document."""
    return chunks.compare_with_edits(_table(spark, folder, "documents"))


def trusted_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity under a model of good documents, and whether it is kept."""
    return perplexity.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, whether they exceed a sequence, and how many characters fit one."""
    counted = tokens.count_tokens(_table(spark, folder, "documents"), tokenizer_file(), SEQUENCE)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE).alias("over_limit"), "n_chars_within")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of sources that weigh 1, 2, 3, repeating."""
    mixed = mixture.mix(_table(spark, folder, "documents"), word_count())
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    packed = packing.pack(_table(spark, folder, "documents"), tokenizer_file(), SEQUENCE)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in every document, and whether they keep it."""
    return rules.judge(_table(spark, folder, "documents")).select("doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier ones already have, and a digest of what is left."""
    cut = suffixes.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards that its id decides, and its shard if there were one more."""
    docs = _table(spark, folder, "documents")
    text = F.coalesce(docs["text"], F.lit(""))
    grown = sharding.rendezvous(docs["doc_id"], dict.fromkeys(range(SHARDS + 1), 1.0))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), grown.alias("grown_shard"))
    # Few bytes a row, which sorting them would otherwise compute from the texts twice.
    placed = sharding.deal(written(rows, "record-keys"), dict.fromkeys(range(SHARDS), 1.0))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector in up to eight whitened components, with the share of variance that each explains."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors, components=8)
    white = written(whitening.whiten(vectors, model).drop("embedding"), "whitened")
    error = whitening.identity_error(white, len(model.eigenvalues))
    explained = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues]).cast("array<double>")
    rows = white.select("vec_id", F.col("white.deviation").cast("long").alias("deviation"), F.posexplode("white.values").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
