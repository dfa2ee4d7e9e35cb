"""Jobs that run each operator on its full input table, with the signature ``(spark, data_dir)``.

The jobs return compact columns, such as digests instead of texts and token ids. Call the operators
directly for the full outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from basketry.llm import (
    language_id,
    line_dedup,
    mixing,
    packing,
    pii,
    pivot_dedup,
    quality_crf,
    quality_rules,
    simhash,
    suffix_dedup,
    tokens,
)
from basketry.llm.pii_examples import create_examples_df
from basketry.llm.pii_patterns import PATTERNS
from basketry.sources.tables import get_table_path

QUALITY_SCORE_THRESHOLD = 0.3


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token training sequences and return their positions."""
    docs = read(spark, data_dir)
    pieces = tokens.tokenize_into_pieces(docs, tokens.default_tokenizer_file())
    digests = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(digests, packing.estimate_max_pieces(docs))


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot and selection flag in a mix that downsamples large sources."""
    docs = read(spark, data_dir).select("doc_id", "source")
    return mixing.interleave_sources(docs, mixing.compute_temperature_shares(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model and score each document, holding out 20% of the labels for testing."""
    docs = read(spark, data_dir)
    held_out = _is_held_out(5, 0)
    model = quality_crf.fit_line_crf(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    return quality_crf.score_quality(docs, model).select(
        "doc_id", held_out, "score", predicted
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, group, and group representative flag."""
    return pivot_dedup.find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in each document: counts and a digest of pattern matches, and all spans."""
    detections = pii.detect_pii(
        read(spark, data_dir), pii.fit_tagger(create_examples_df(spark))
    )
    matches = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return size(F.filter(matches, lambda span: span["kind"] == kind)).cast("bigint")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return detections.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERNS),
        sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, holding out 25% of the labels for testing."""
    docs = read(spark, data_dir)
    held_out = _is_held_out(4, 2)
    model = language_id.fit_language_model(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes; return per-document counts and cleaned-text digests."""
    return suffix_dedup.remove_duplicate_substrings(read(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's word counts and perplexity, and whether the quality rules keep it."""
    return quality_rules.judge_quality(read(spark, data_dir))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document, using its source as the host."""
    cleaned = line_dedup.drop_boilerplate_lines(
        read(spark, data_dir), host=col("source")
    )
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped", "text")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id connected to it by Hamming distance <= 2."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))
