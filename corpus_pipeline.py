"""From raw documents to encoded training texts.

``STAGES`` run in order; each takes what the one before kept.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.decontamination import find_benchmark_passages, is_contaminated
from churnscope.llm.line_dedup import deduplicate_lines
from churnscope.llm.piece_lattice import default_model, encode_texts
from churnscope.llm.shingle_join import without_near_duplicates
from churnscope.llm.storage import as_table
from churnscope.llm.toxicity import score_toxicity, toxicity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    scored = score_toxicity(docs, toxicity_model(spark, sf_dir, docs))
    return scored.where("toxicity < 0.5").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one has; one may be left empty."""
    return deduplicate_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group; rows without an id stay."""
    return without_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than one word in twenty is benchmark text."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(~is_contaminated()).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their pieces and the next best segmentations."""
    return encode_texts(docs, default_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, writing each result as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = as_table(stage(spark, docs, sf_dir), name)
    return docs
