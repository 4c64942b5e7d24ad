"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last return document rows with the schema unchanged. See each stage's underlying
operator for how it handles nulls, empty text and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm import exact_dedup, mixing, packing, quality, queries, simhash
from orderloom.llm.corpus import read_corpus_table
from orderloom.session import build_session
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.tables import write_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows using a classifier trained on the labelled documents in `sf_dir`."""
    return quality.drop_low_quality(docs, queries.fit_quality_classifier(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty text are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs, queries.EXACT_COPY_TO_KEEP)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash group."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target. Repeated rows keep their id."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.apply_mixture(docs, mixing.plan_mixture(docs, weights))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows, including repeats, into chunks with their ids and sequence positions."""
    return packing.pack_documents(docs, queries.load_vocabulary(queries.PACKED_END_ID))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result for the next to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline and store one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the sequences")
    args = parser.parse_args()
    chunks = run(build_session("orderloom corpus pipeline"), args.data_dir)
    packing.assemble_sequences(chunks).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
