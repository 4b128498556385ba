"""Jobs that run the corpus operators over full tables, each taking `(spark, data_dir)`.

`data_dir` contains `documents.parquet` and `embeddings.parquet`. Vocabulary files are read from
`$TOKENIZER_DIR`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm import (
    language,
    licenses,
    lines,
    near_copies,
    packing,
    pieces,
    quality,
    search,
    substrings,
    suffixes,
)
from tallylake.llm.batches import read_tokenizer_file
from tallylake.operators.staging import stage

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
SEPARATOR_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 neighbours of every twentieth embedding by quantized inner product."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", search.quantize(F.col("embedding"), scale=64).alias("weights")
    )
    return search.search_top_k(
        search.build_block_index(vectors),
        vectors.filter(F.col("vec_id") % 20 == 0),
        k=20,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and rule results under the first and latest policies.

    If exactly one rule rejects a document, `only_rule` names it and `n_regained` counts the extra
    documents that would pass without that rule.
    """
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    version, policy = max(quality.POLICIES.items())
    rule_results = stage(
        quality.evaluate_quality_rules(read_documents(spark, data_dir))
    )
    # Small enough to broadcast: one row per rule.
    ablations = F.broadcast(
        quality.compute_rule_ablations(rule_results, {version: policy})
    )
    return rule_results.join(
        ablations, quality.policy_violations(policy) == F.col("bit"), "left"
    ).select(
        *leading_cols,
        (~quality.passes_policy(quality.POLICIES[1])).alias("base_failed"),
        quality.passes_policy(policy).alias("kept"),
        *[name for name in rule_results.columns if name not in leading_cols],
        F.col("rule").alias("only_rule"),
        "n_regained",
    )


def dropout_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with BPE dropout and report whether the text round-trips."""
    model = pieces.PieceModel.load(PIECE_MODEL)
    return pieces.decode(
        pieces.encode(read_documents(spark, data_dir), model), model
    ).select(
        "doc_id",
        "piece_ids",
        F.array_size("piece_ids").cast("long").alias("n_pieces"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return near_copies.cluster_near_duplicates(read_documents(spark, data_dir))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    cleaned = lines.remove_repeated_lines(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return language.identify_language(
        docs, language.train_context_trees(docs.filter(~held_out))
    ).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses by exact phrase matching and notice containment."""
    return licenses.scan_licenses(read_documents(spark, data_dir)).documents.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def repeated_byte_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals of 100-byte substrings that also start earlier in the corpus."""
    return suffixes.remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        _sha256(F.col("kept_bytes")),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return checksummed_pieces(read_documents(spark, data_dir)).drop("ids")


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals of 50-word passages that occur in an earlier document."""
    cleaned = substrings.remove_repeated_passages(read_documents(spark, data_dir))
    single_spaced = F.trim(F.regexp_replace("text", r"[\x09-\x0D]\s*| \s+", " "))
    normalized_text = F.coalesce(single_spaced, F.lit(""))
    return cleaned.select("doc_id", "n_words", "n_removed", _sha256(normalized_text))


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 2,048-token sequences and add a checksum of each chunk's token ids."""
    packed = packing.pack_documents(
        docs, read_tokenizer_file(PACKING_VOCABULARY), SEPARATOR_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        *[checksum if name == "ids" else name for name in packed.columns], "ids"
    )


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256).alias("kept_sha256")
