"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last
return the columns of documents.  A stage's result is written as a table in the
shared folder, which the next one reads.

    python corpus_pipeline.py FOLDER OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm import mixture, packing, queries, rules, simhash, suffixes
from goldleaf.llm.tables import written
from goldleaf.session import local_session


def set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, list]:
    """The documents with columns of these names, which an operator would replace, renamed; and what selects all as they were."""
    own = {c: f"own {c}" for c in docs.columns if c.lower() in names}
    return docs.withColumnsRenamed(own), [F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns]


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    docs, columns = set_aside(docs, "quality")
    return rules.judge(docs).where("quality.kept").select(columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with near-equal fingerprints, the one with the smallest id; of rows that share it or have none, one."""
    docs, columns = set_aside(docs, "row")
    rows = written(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), shingle=3, distance=2)
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc_id"), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select(columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones have; characters cut in two go too, and documents with nothing left."""
    docs, columns = set_aside(docs, "kept", "n_removed", "n_spans")
    cut = suffixes.remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))).otherwise(F.col("text"))
    cut = cut.withColumn("text", text).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; the one in which a quota ends gives its first words, with single blanks between them."""
    docs, columns = set_aside(docs, "mix")
    mixed = mixture.mix(docs, queries.word_count())
    whole, rest = F.floor(F.col("mix.taken") / F.col("mix.size")).cast("int"), F.col("mix.taken") % F.col("mix.size")
    part = F.array_join(F.slice(F.array_remove(F.split("text", rules.SPACES), ""), F.lit(1), rest.cast("int")), " ")
    copies = F.concat(F.array_repeat(F.col("text"), whole), F.when(rest > 0, F.array(part)).otherwise(F.array().cast("array<string>")))
    out = mixed.where("mix.taken > 0").withColumn("text", F.explode(copies))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences' pieces with their token ids."""
    return packing.pack(docs, queries.tokenizer_file(), queries.SEQUENCE)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.getActiveSession() or local_session(), sys.argv[1]).write.parquet(sys.argv[2])
