"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents(doc_id, text, source, ...)``, ``labels(doc_id, toxic)``,
``embeddings(vec_id, embedding)`` and ``pages(page_id, url)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birthroll.llm.corpus import scan, materialize_table
from birthroll.llm.exact_search import exact_top_k, quantize
from birthroll.llm.graph_search import build_graph_index, search_graph_index
from birthroll.llm.jaccard_join import find_near_duplicate_groups
from birthroll.llm.mixing import cycling_weights, plan_mix
from birthroll.llm.packing import chunk_documents, pack_chunks
from birthroll.llm.substring_dedup import find_duplicate_substrings
from birthroll.llm.token_counts import count_tokens
from birthroll.llm.token_store import read_token_store, write_token_store
from birthroll.llm.tokenizer import load_tokenizer
from birthroll.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from birthroll.llm.url_filter import UrlRule, classify_urls
from birthroll.scratch import new_scratch_path

TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
END_ID = 2
SEQUENCE_LENGTH = 1024
SOURCE_WEIGHTS = cycling_weights(1, 2, 3)
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str = TRAINING_TOKENIZER,
) -> DataFrame:
    """Write all documents to a token store and return its entries with token id checksums."""
    path = out_dir or new_scratch_path(spark, "tokens")
    write_token_store(
        scan(spark, data_dir, "documents"), path, load_tokenizer(tokenizer), END_ID
    )
    stored = read_token_store(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, n: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their shingles."""
    return find_near_duplicate_groups(scan(spark, data_dir, "documents"), n, percent)


def plan_source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the mix plan with the word count sampled from each document, including repeats."""
    plan = plan_mix(scan(spark, data_dir, "documents"), SOURCE_WEIGHTS, seed=seed)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def exact_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the exact top ``k`` by quantized inner product for ids divisible by ``query_stride``."""
    vectors = quantize(scan(spark, data_dir, "embeddings"), 256)
    return exact_top_k(vectors.filter(F.col("vec_id") % query_stride == 0), vectors, k)


def compute_toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Train a toxicity model with a third of the documents held out, then score every document."""
    docs = scan(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_toxicity_model(
        docs, scan(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model, threshold)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def find_approximate_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Index all vectors and query the index with those whose id is divisible by ``query_stride``."""
    vectors = scan(spark, data_dir, "embeddings")
    index = materialize_table(build_graph_index(vectors))
    return search_graph_index(
        index, vectors.filter(F.col("vec_id") % query_stride == 0), k
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 13
) -> DataFrame:
    """Return each document's count of words in duplicate passages and a digest of the rest."""
    deduplicated = find_duplicate_substrings(scan(spark, data_dir, "documents"), window)
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text.cast("binary"), 256).alias("kept_sha256")
    return deduplicated.fillna({"text": ""}).select(
        "doc_id", "n_words", "n_removed", digest
    )


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = 4096,
    tokenizer: str = COUNTING_TOKENIZER,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed ``max_tokens``."""
    counts = count_tokens(scan(spark, data_dir, "documents"), load_tokenizer(tokenizer))
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def plan_sequence_packing(
    spark: SparkSession,
    data_dir: str,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer: str = TRAINING_TOKENIZER,
) -> DataFrame:
    """Return the best-fit placement of each document chunk, with a checksum of its token ids."""
    docs = scan(spark, data_dir, "documents")
    chunks = chunk_documents(docs, load_tokenizer(tokenizer), sequence_length, END_ID)
    checksums = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_chunks(checksums, sequence_length, docs.count())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using :data:`URL_RULES`. URLs that match no rule are allowed."""
    classified = classify_urls(scan(spark, data_dir, "pages"), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict")
