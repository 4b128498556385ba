"""License notice detection using an exact set-containment join and built-in Spark functions.

Tokens are word bigrams. Each text is split into blocks with 50% overlap, so that any notice falls
entirely within one block. A block matches a notice if it contains a given fraction of the
notice's tokens. With tokens ordered by corpus frequency, the prefix, length and positional
filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008),
prune most candidate pairs with no false negatives.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.documents import KEY_COLUMNS, add_document_key, restore_doc_id
from tallylake.llm.license_notices import NOTICES, PHRASES, NoticeTemplate
from tallylake.operators.staging import stage
from tallylake.sources.literal import create_literal_df

# All collected or broadcast data is derived from the notices, so this limit also bounds its size.
MAX_NOTICE_CHARACTERS = 200_000

# ASCII characters other than digits and lower-case letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseScan:
    """Results of a license scan.

    `matches` has one row per matching block and notice: `doc_id`, `block_start` (in words), the
    notice's list index as `notice`, its `label`, and the `containment`.

    `documents` has one row per input row: `doc_id`, `n_words`, the exact `phrases` as structs of
    `start` and `label`, the sorted `labels` of phrases and matches, and `score`, the highest
    containment or 0 if no notice matched.
    """

    matches: DataFrame
    documents: DataFrame


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[NoticeTemplate] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> LicenseScan:
    """Scan full texts for `notices` and `phrases`. Phrases must be given as lower-case words.

    ASCII case and punctuation are ignored. A null or empty text has no words and no labels. Rows
    with null or duplicate IDs each get their own result. If notices in a family tie for the best
    match, all of their labels are assigned. Only `doc_id` and `text` are read.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if not 0 < sum(len(notice.wording) for notice in notices) <= MAX_NOTICE_CHARACTERS:
        raise ValueError(
            f"The notices must have 1 to {MAX_NOTICE_CHARACTERS} characters in all"
        )
    notice_rows = [(idx, *notice) for idx, notice in enumerate(notices)]
    schema = "notice int, label string, family string, text string"
    templates = _with_words(
        create_literal_df(docs.sparkSession, notice_rows, schema)
    ).select(
        "notice",
        "label",
        "family",
        F.array_compact(
            F.transform("words", lambda _, start: _ngram_at(start, 2))
        ).alias("tokens"),
    )
    token_lists = [row.tokens for row in templates.select("tokens").collect()]
    if not all(token_lists):
        raise ValueError("A notice needs at least two words")

    features = stage(
        _extract_text_features(
            add_document_key(docs), set().union(*token_lists), phrases
        )
    )
    stride = max(map(len, token_lists))
    min_tokens = min(len(set(t)) for t in token_lists)
    matches = _containment_join(features, templates, stride, min_tokens, threshold)
    doc_id = restore_doc_id(F.col("doc")).alias("doc_id")
    return LicenseScan(
        matches.select(doc_id, "block_start", "notice", "label", "containment"),
        _assign_labels(features, matches).select(
            doc_id, "n_words", "phrases", "labels", "score"
        ),
    )


def _extract_text_features(
    docs: DataFrame, tokens: set[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract each row's word count, phrase matches and notice tokens in a single pass."""

    def filter_by_first_word(texts: Iterable[str], starts: Column) -> Column:
        first_words = sorted({text.split(" ")[0] for text in texts})
        return F.filter(starts, lambda start: F.get("words", start).isin(first_words))

    def token_at(start: Column) -> Column:
        return F.struct(start.alias("start"), _ngram_at(start, 2).alias("token"))

    def phrases_at(start: Column) -> Column:
        candidates = [
            F.when(
                _ngram_at(start, len(phrase.split(" "))) == phrase,
                F.struct(start.alias("start"), F.lit(label).alias("label")),
            )
            for phrase, label in phrases.items()
        ]
        return F.array_compact(
            F.array(*candidates).cast("array<struct<start: int, label: string>>")
        )

    starts = filter_by_first_word(
        [*tokens, *phrases], F.sequence(F.lit(0), F.size("words"))
    )
    token_hits = F.filter(
        F.transform("starts", token_at), lambda hit: hit.token.isin(sorted(tokens))
    )
    phrase_hits = F.flatten(
        F.transform(filter_by_first_word(phrases, F.col("starts")), phrases_at)
    )
    return (
        _with_words(docs)
        .withColumn("starts", starts)
        .select(
            *KEY_COLUMNS,
            F.size("words").cast("long").alias("n_words"),
            token_hits.alias("hits"),
            phrase_hits,
        )
        .toDF(*KEY_COLUMNS, "n_words", "hits", "phrases")
    )


def _containment_join(
    features: DataFrame,
    templates: DataFrame,
    stride: int,
    min_tokens: int,
    threshold: float,
) -> DataFrame:
    hits = features.select(*KEY_COLUMNS, F.inline("hits"))
    frequencies = F.broadcast(
        hits.groupBy("token").agg(F.count("*").alias("frequency"))
    )

    def rank_tokens(tokens: DataFrame, *group_columns: str) -> DataFrame:
        """Explode each token set, rarest first. `rest` counts the token and those after it."""
        sorted_tokens = F.sort_array(F.collect_set(F.struct("frequency", "token")))[
            "token"
        ]
        token_sets = (
            tokens.join(frequencies, "token", "left")
            .groupBy(*group_columns)
            .agg(sorted_tokens.alias("set"))
        )
        exploded = token_sets.select(
            "*", F.posexplode("set").alias("position", "token")
        )
        return exploded.withColumn("rest", F.size("set") - F.col("position")).drop(
            "position"
        )

    aligned_start = F.col("start") - F.col("start") % stride
    block_hits = hits.withColumn(
        "block_start", F.explode(F.array(aligned_start - stride, aligned_start))
    )
    block_prefixes = rank_tokens(
        block_hits.filter(F.col("block_start") >= 0), *KEY_COLUMNS, "block_start"
    ).filter(F.col("rest") / min_tokens >= threshold)
    notice_tokens = templates.withColumn("token", F.explode("tokens"))
    notice_prefixes = (
        rank_tokens(notice_tokens, "notice", "label", "family")
        .filter(F.col("rest") / F.size("set") >= threshold)
        .select("token", "notice", "label", "family", F.col("set").alias("wanted"))
    )

    length_filter = F.size("set") / F.size("wanted") >= threshold
    positional_filter = F.col("rest") / F.size("wanted") >= threshold
    return (
        block_prefixes.join(F.broadcast(notice_prefixes), "token")
        .filter(length_filter & positional_filter)
        .withColumn("common", F.array_intersect("set", "wanted"))
        .withColumn("containment", F.size("common") / F.size("wanted"))
        # A pair can join on several tokens. Deduplicate by keeping the row for the rarest one.
        .filter(
            (F.get("common", 0) == F.col("token")) & (F.col("containment") >= threshold)
        )
    )


def _assign_labels(features: DataFrame, matches: DataFrame) -> DataFrame:
    best_labels = F.filter(
        "rivals", lambda candidate: candidate.containment == F.col("best")
    )["label"]
    best_matches = (
        matches.groupBy(*KEY_COLUMNS, "family")
        .agg(
            F.max("containment").alias("best"),
            F.collect_set(F.struct("containment", "label")).alias("rivals"),
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.max("best").alias("score"),
            F.flatten(F.collect_list(best_labels)).alias("matched"),
        )
    )
    labels = F.array_union(F.col("phrases.label"), F.coalesce("matched", F.array()))
    return features.join(best_matches, KEY_COLUMNS, "left").withColumns(
        {"labels": F.sort_array(labels), "score": F.coalesce("score", F.lit(0.0))}
    )


def _with_words(df: DataFrame) -> DataFrame:
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumn(
        "words",
        F.array_remove(F.split(F.coalesce(lowercased, F.lit("")), _SEPARATORS), ""),
    )


def _ngram_at(start: Column, num_words: int) -> Column:
    in_bounds = start + num_words <= F.size("words")
    return F.when(in_bounds, F.concat_ws(" ", F.slice("words", start + 1, num_words)))
