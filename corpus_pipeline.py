"""Build a training mix from raw documents: quality filtering, line and near deduplication, decontamination, mixing.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except
the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.boilerplate import BoilerplateRemover
from tillstar.llm.decontamination import Decontaminator
from tillstar.llm.near_duplicates import NearDuplicateDetector
from tillstar.llm.quality import CoTrainer
from tillstar.llm.queries import TRAINING_MIX
from tillstar.sources.scratch import scratch_folder, scratch_scope
from tillstar.sources.tables import read_feed


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the co-trained classifier. Documents with no words are dropped regardless of label."""
    return CoTrainer().fit(docs, read_feed(spark, sf_dir, "labels")).keep_accepted(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute `n_chars`.

    The first document containing each such line keeps it, so a widely syndicated article is not lost entirely.
    Documents containing only boilerplate are dropped; null text stays null.
    """
    return _recompute_n_chars(BoilerplateRemover(keep_first=True).keep_content(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster linked by five-word shingle similarity of at least 0.8."""
    return NearDuplicateDetector().keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return Decontaminator().keep_clean(docs, read_feed(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document copy, with its `epoch`, schedule `slot` and word count (`taken`)."""
    return _recompute_n_chars(TRAINING_MIX.plan(docs).documents(docs))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


STAGES = [
    ("quality", drop_low_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Empty input produces an empty mix.

    Each stage's output is written as Parquet to the shared scratch directory and read back, so losing an executor
    recomputes at most part of one stage. A stage's intermediate tables are released as soon as its output is written.
    """
    docs = read_feed(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = scratch_folder(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(stage_dir)
        docs = spark.read.schema(result.schema).parquet(stage_dir)
    return docs
