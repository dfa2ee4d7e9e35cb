"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. See each stage's operator for how it handles nulls, empty
and very long texts, duplicate rows, empty tables and extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from basketry.llm import line_dedup, mixing, packing, quality_rules, simhash, tokens
from basketry.llm.frames import unpack_row, pack_row
from basketry.llm.stages import run_stages
from basketry.session import build_session


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outside their language's perplexity band."""
    return quality_rules.drop_low_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``, keeping all documents."""
    pages = docs.select(pack_row(), "source", "text")
    cleaned = line_dedup.drop_boilerplate_lines(pages, host=col("source"))
    return unpack_row(cleaned, text=col("text"), n_chars=length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster connected by SimHash Hamming distance <= 2."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample oversized sources to their target weights and sort the rows in schedule order."""
    keyed = docs.select(pack_row(), "doc_id", "source")
    scheduled = mixing.interleave_sources(
        keyed, mixing.compute_temperature_shares(docs)
    )
    return unpack_row(scheduled.filter("selected").orderBy("slot"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack 1,024-token sequences in mix order and return each piece's token ids and position."""
    return packing.pack_in_order(docs, tokens.default_tokenizer_file())


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the pipeline on ``documents`` and return the output of the last stage.

    Each output is written as Parquet under the stage's name, in ``output_dir`` (by default a new
    subdirectory of the shared directory), and read back for the next stage. With ``resume``, stages
    that an earlier run completed in that directory on the same documents are skipped.
    """
    return run_stages(spark, STAGES, sf_dir, output_dir, resume)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="where the result of each stage goes")
    parser.add_argument(
        "--resume", action="store_true", help="go on after the finished stages"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir, arguments.resume)
