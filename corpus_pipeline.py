"""From raw documents to encoded training data.

Each stage is a function of (spark, docs, sf_dir), where ``docs`` is what the
stage before it kept and ``sf_dir`` holds the delivered tables. All stages but
the last return the columns of ``docs``. Between stages the documents are written
as Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.chunk_encoding import with_encodings
from snapline.llm.exact_dedup import without_duplicates
from snapline.llm.line_quality import fit_quality, quality
from snapline.llm.ngram_join import one_of_each_class
from snapline.llm.source_mix import mixed_documents
from snapline.llm.storage import stored
from snapline.llm.text_units import default_tokenizer

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose lines look good, learnt from the labelled ones among them."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality(F.col("text"), model) >= MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents whose texts are equal, white space apart."""
    return without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class linked by four fifths of their five-word shingles."""
    return one_of_each_class(docs, words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (little-endian, 32 bits each), and whether they decode to its text."""
    return with_encodings(docs.select("doc_id", "source", "text"), default_tokenizer()).select(
        "doc_id",
        "source",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes_back"),
    )


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the delivered documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
