"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs_df, sf_dir)``, where ``docs_df`` is the previous stage's output and
``sf_dir`` is the data folder. All but the last return the columns of ``documents``. See the
operators in ``birthroll.llm`` for how nulls, empty texts and duplicate IDs are handled. Empty input
produces empty output, and extra columns are passed through until the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birthroll.llm import jobs
from birthroll.llm.corpus import scan, materialize_table
from birthroll.llm.jaccard_join import drop_near_duplicates
from birthroll.llm.mixing import mix_sources
from birthroll.llm.packing import pack_documents
from birthroll.llm.substring_dedup import remove_duplicate_substrings
from birthroll.llm.tokenizer import load_tokenizer
from birthroll.llm.toxicity import drop_toxic, train_toxicity_model


def without_toxic(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the data folder's labels. Keep empty texts."""
    model = train_toxicity_model(
        scan(spark, sf_dir, "documents"), scan(spark, sf_dir, "labels")
    )
    return drop_toxic(docs_df, model)


def without_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group. Output IDs are unique."""
    return drop_near_duplicates(docs_df)


def without_repeated_passages(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose all words."""
    deduped_df = remove_duplicate_substrings(docs_df)
    if "n_chars" not in docs_df.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs_df.schema["n_chars"].dataType)
    )


def mixed(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their ID."""
    return mix_sources(docs_df, jobs.SOURCE_WEIGHTS)


def packed(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including upsampled copies, and pack the token chunks into sequences."""
    tokenizer = load_tokenizer(jobs.TRAINING_TOKENIZER)
    chunks_df = pack_documents(docs_df, tokenizer, jobs.SEQUENCE_LENGTH, jobs.END_ID)
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("ngram_jaccard_join", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("source_mixing", mixed),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared folder."""
    docs_df = scan(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs_df = materialize_table(stage(spark, docs_df, sf_dir))
    return docs_df
