"""Queries that run each corpus operator on a full table in a data directory, with typical settings.

Where an operator's output would be as large as the corpus, the query returns a digest instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    crc32,
    expr,
    inline,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    trim,
)

from placematch.llm import language_model
from placematch.llm.decontamination import find_contamination
from placematch.llm.extraction import extract_articles
from placematch.llm.lines import remove_common_lines
from placematch.llm.neighbours import find_nearest_neighbours
from placematch.llm.packing import pack
from placematch.llm.quality import fit_corpus
from placematch.llm.recompression import remove_repeated_windows
from placematch.llm.resampling import (
    HashedNgramFeatures,
    fit_importance,
    rank_documents,
)
from placematch.llm.simhash import near_duplicate_groups
from placematch.llm.sparse_suffixes import remove_repeated_passages
from placematch.llm.tables import read
from placematch.llm.tokens import tokenize_into_pieces
from placematch.llm.urls import ALLOW, BLOCK, filter_urls
from placematch.llm.vector_codes import (
    encode_vectors,
    train_codebooks,
    with_label_errors,
)

# URL filter rules, as (verdict, host, path).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized document pieces into 1,024-token sequences and return their positions."""
    pieces = tokenize_into_pieces(
        _read_document_texts(spark, data_dir), max_tokens=1024
    )
    digests = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack(digests, capacity=1024)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    cleaned = remove_repeated_passages(
        _read_document_texts(spark, data_dir), min_words=50
    )
    return cleaned.select("doc_id", "n_words", "n_removed", "removed_spans", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark and the items it matches."""
    matches = find_contamination(
        _read_document_texts(spark, data_dir), read(spark, data_dir, "benchmark"), 10
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "nvl(longest_match.length, 0) AS longest_match",
        "longest_match.start AS match_start",
        "longest_match.item_id AS match_item",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = extract_articles(
        read(spark, data_dir, "pages", "page_id", "url", "html")
    )
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to decision trees trained on them."""
    literals = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.range(1, numPartitions=1).select(inline(literals))
    urls = read(spark, data_dir, "pages", "page_id", "url")
    classified = filter_urls(urls, rules.toDF("verdict", "host", "path"))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose ``vec_id`` is a multiple of 100."""
    embeddings = read(spark, data_dir, "embeddings", "vec_id", "embedding")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 100 = 0"), k=10
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, and whether to keep it."""
    docs = read(
        spark, data_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    return fit_corpus(docs, read(spark, data_dir, "labels")).verdicts()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on 80%. Null ids are never held out."""
    held_out = expr("crc32(string(doc_id)) % 5 <=> 1")
    docs = _read_document_texts(spark, data_dir).withColumn("held_out", held_out)
    return language_model.score_documents(
        docs, language_model.train(docs.filter("NOT held_out"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component (min id) at Hamming distance <= 3."""
    groups = near_duplicate_groups(
        _read_document_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    hex_fingerprint = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr("doc_id", hex_fingerprint, "component_id")


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document and hash the remaining text."""
    cleaned = remove_repeated_windows(_read_document_texts(spark, data_dir), window=13)
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by unigram similarity to the benchmark and rank a weighted 10% sample."""
    docs = _read_document_texts(spark, data_dir)
    features = HashedNgramFeatures(max_words=1, buckets=10_000)
    importance = fit_importance(docs, read(spark, data_dir, "benchmark"), features)
    return rank_documents(docs, importance, percent=10, min_words=20, seed=2024).drop(
        "n_words"
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines of 20+ characters that occur in 3+ documents and hash the remaining text."""
    cleaned = remove_common_lines(
        _read_document_texts(spark, data_dir), min_documents=3, min_chars=20
    )
    digest = "sha2(nvl(text, ''), 256) AS kept_sha256"
    return cleaned.selectExpr("doc_id", "n_lines", "n_dropped", digest)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to 8 codebook indexes and report the error per vector and label."""
    embeddings = read(spark, data_dir, "embeddings", "vec_id", "embedding", "label")
    codebooks = train_codebooks(embeddings, parts=8, entries=16, rounds=6, scale=4096)
    encoded = with_label_errors(encode_vectors(embeddings, codebooks))
    digest = f"'{codebooks.sha256()}' AS codebooks_sha256"
    return encoded.selectExpr(
        "vec_id", "lower(hex(code)) AS code", "error", "label_error", digest
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents", "doc_id", "text")
