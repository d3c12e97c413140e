"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, pack.

Every stage takes the Spark session, the output of the previous stage, and the data directory that
contains ``labels`` and ``benchmark``. All stages except the last preserve their input columns.
Null texts are treated as empty, duplicate rows are dropped during near-duplicate removal, and an
empty input produces no sequences. See ``placematch.llm`` for details.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from placematch.llm.decontamination import drop_contaminated
from placematch.llm.document_views import isolate_document_columns
from placematch.llm.packing import assemble_sequences, pack
from placematch.llm.quality import fit_corpus
from placematch.llm.recompression import remove_repeated_windows
from placematch.llm.simhash import drop_near_duplicates
from placematch.llm.tables import read
from placematch.llm.tokens import tokenize_into_pieces
from placematch.session import build_session, get_scratch_dir

SEQUENCE_TOKENS = 1024


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifiers label as low quality or toxic.

    Texts are classified without truncation, and null text is treated as empty. Duplicate rows get
    the same prediction. Other columns pass through, regardless of their names.
    """
    return fit_corpus(docs, read(spark, sf_dir, "labels")).kept()


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group.

    Texts are hashed without truncation. Null and empty texts form one group, and duplicate rows
    are reduced to one. Other columns pass through, regardless of their names.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word windows that appear in an earlier document, and update ``n_chars``.

    Documents that lose all their words are dropped; those that had no words are left unchanged.
    Texts are processed without truncation, and rows with the same id are not deduplicated against
    each other. Other columns pass through.
    """
    isolated_df, restore_columns = isolate_document_columns(docs)
    deduped_df = remove_repeated_windows(isolated_df, window=13).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in isolated_df.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", expr("if(n_removed > 0, length(text), n_chars)")
        )
    return restore_columns(deduped_df.select(*isolated_df.columns))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Texts are searched without truncation. Null and empty texts are kept, and duplicate rows are
    kept or dropped together. Other columns pass through, regardless of their names.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"), window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence.

    Long texts are split into several pieces; null or empty texts produce only the end token.
    Duplicate rows are each packed. Offsets are contiguous. Columns other than id and text are ignored.
    """
    pieces = tokenize_into_pieces(
        docs.select("doc_id", "text"), max_tokens=SEQUENCE_TOKENS
    )
    packed = pack(pieces.withColumn("ids_crc32", crc32("token_ids")), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("token_ids").columns, "token_ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_substrings),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared scratch directory."""
    run_dir = f"{get_scratch_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{run_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
