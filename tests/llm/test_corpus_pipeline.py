"""The stages on a small table with odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_dir):
    docs = start = spark.read.parquet(str(data_dir / "odd" / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, str(data_dir / "odd")), name.replace(" ", "-"))
        assert docs.dtypes == start.dtypes
        assert 0 < docs.count() <= 3 * start.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(data_dir / "odd"))
    assert packed.where("piece = 0").count() == docs.count()


def test_one_row_of_each_group_is_left_whatever_its_ids(spark):
    a, b, c = ("".join(f"{w}{i} " for i in range(40)) for w in ("red", "blue", "green"))
    rows = [(5, a), (5, a), (7, a), (None, a), (None, b), (None, b), (5, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=lambda r: r[1]) == [(None, b), (5, c), (5, a)]


def test_stages_leave_columns_of_other_names_alone(spark, data_dir):
    own = {c: f"own {c}" for c in ("quality", "row", "kept", "n_removed", "n_spans", "mix")}
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    for c, value in own.items():
        docs = docs.withColumn(c, F.lit(value))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, "")
        assert left.dtypes == docs.dtypes, name
        assert left.select(*own).distinct().collect() == [tuple(own.values())], name
