"""Prepare a corpus for training: from raw documents to token ids.

Documents pass through five stages.  Each works on all that the stage before
it kept, and its result is written to the shared work folder before the next
one reads it, so a lost executor or a restart costs one stage at most.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/tokens")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import benchmark_overlap, byte_pair, jaccard_join, personal_data, quality
from marquee.llm.tables import read_table
from marquee.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on labels, accepts."""
    trees = quality.fit_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return quality.good_documents(docs, trees)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not repeat the benchmark."""
    return benchmark_overlap.uncontaminated(docs, read_table(spark, folder, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data masked in their texts."""
    return personal_data.mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids: doc_id, ids and n_tokens."""
    return byte_pair.encode(docs, byte_pair.read_ranks()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_private),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{work}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
