"""Rule-based quality filtering: compute text metrics once and reuse them across policies.

The results table stores each document's metrics and a bitmask of its failed rules. A policy is a
mask over those bits, so applying a new policy or running a rule ablation never rereads the text.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    to_struct_array,
    lengths_to_offsets,
    parent_indices,
    segment_sums,
)
from tallylake.llm.batches import ByteBatch, WordBatch, batch_column, slice_batches

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_repeat_words",
    "n_letter_words",
    "n_upper_words",
    "n_insults",
    "n_lines",
    "line_bytes",
    "n_dup_lines",
    "dup_line_bytes",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Failure condition for each rule. Its position determines its bit, so append new rules at the end
# to stay compatible with stored results.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_upper_words > 30 * n_words",
    "repeated_lines": "100 * dup_line_bytes > 30 * line_bytes",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "abusive": "n_insults >= 2 AND 200 * n_insults > n_words",
}

# Rules enforced by each policy version. Released versions must not change.
POLICIES = {1: ("too_short", "repeated_phrases")}
POLICIES[2] = (
    *POLICIES[1],
    "odd_word_length",
    "many_symbols",
    "few_letters",
    "shouting",
)
POLICIES[3] = (
    *POLICIES[2],
    "repeated_lines",
    "bullet_list",
    "cut_off_lines",
    "abusive",
)

# Markup and decorative characters, list item markers, and common English insults.
SYMBOLS = "#*$%&|<>"
BULLETS = ("-", "*", "•", "‣", "◦")
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)


def evaluate_quality_rules(
    docs: DataFrame, rules: Mapping[str, str] = RULES, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Return each row's `doc_id`, `MEASUREMENTS` and a `failures` bitmask of its failed rules.

    `rules` holds at most 63 SQL predicates over the metrics. Words are split on ASCII whitespace,
    and blank lines are ignored. `n_repeat_words` counts words covered by a trigram that repeats in
    the text. `n_insults` counts words in the lowercase list `insults`, which is English-only by
    default. All metrics are 0 for null or empty text. Rows are evaluated independently, so null
    and duplicate ids are allowed; other columns are not read.
    """
    if len(rules) > 63:
        raise ValueError("A ledger has room for 63 rules")
    schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
    metrics = batch_column(
        partial(_measure_batches, insults), schema, text=F.col("text").cast("string")
    )
    bits = [
        F.when(F.expr(rule), 1 << bit).otherwise(0)
        for bit, rule in enumerate(rules.values())
    ]
    return (
        docs.select("doc_id", metrics.alias("measured"))
        .select("doc_id", "measured.*")
        .withColumn("failures", reduce(Column.bitwiseOR, bits, F.lit(0).cast("long")))
    )


def rule_mask(names: Iterable[str], rules: Mapping[str, str] = RULES) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(rules).index(name) for name in set(names))


def policy_violations(
    policy: Iterable[str], rules: Mapping[str, str] = RULES
) -> Column:
    """Return the `failures` bitmask restricted to the rules in `policy`."""
    return F.col("failures").bitwiseAND(rule_mask(policy, rules))


def passes_policy(policy: Iterable[str], rules: Mapping[str, str] = RULES) -> Column:
    """Return whether a result row passes every rule in `policy`."""
    return policy_violations(policy, rules) == 0


def compute_rule_ablations(
    rule_results: DataFrame,
    policies: Mapping[int, Iterable[str]] = POLICIES,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Compute ablation statistics for each `rule` (with its `bit`) in each policy `version`.

    `n_kept` counts documents that pass the policy and `n_failed` those that fail the rule.
    `n_regained` and `words_regained` count the extra documents and words that would pass without
    the rule. `always_with` is the bitmask of rules that fail whenever this one does, which reveals
    redundant rules. Empty input returns no rows.
    """
    policy_rules = [
        F.struct(
            F.lit(version).alias("version"),
            F.lit(name).alias("rule"),
            F.lit(rule_mask(policy, rules)).cast("long").alias("mask"),
            F.lit(rule_mask([name], rules)).cast("long").alias("bit"),
        )
        for version, policy in policies.items()
        for name in policy
    ]
    violations = F.col("failures").bitwiseAND(F.col("mask"))
    fails_rule = violations.bitwiseAND(F.col("bit")) != 0
    is_sole_failure = violations == F.col("bit")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        rule_results.groupBy("failures")
        .agg(F.count("*").alias("docs"), F.sum("n_words").alias("words"))
        .select("*", F.inline(F.array(*policy_rules)))
        .groupBy("version", "rule", "bit")
        .agg(
            sum_if("docs", violations == 0).alias("n_kept"),
            sum_if("docs", fails_rule).alias("n_failed"),
            sum_if("docs", is_sole_failure).alias("n_regained"),
            sum_if("words", is_sole_failure).alias("words_regained"),
            F.bit_and(F.when(fails_rule, violations)).alias("always_with"),
        )
    )


def _measure_batches(
    insults: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Array]:
    is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    for batch in slice_batches(batches):
        texts = ByteBatch.of(batch["text"])
        metrics = _measure_words(WordBatch.of(texts), insults)
        metrics |= _measure_lines(batch["text"].fill_null(""))
        metrics["n_symbols"] = segment_sums(is_symbol.take(texts.data), texts.bounds)
        yield to_struct_array(**{name: metrics[name] for name in MEASUREMENTS})


def _measure_words(words: WordBatch, insults: Sequence[str]) -> dict[str, np.ndarray]:
    vocab = words.vocabulary.view(pa.large_string())
    normalized_vocab = pc.utf8_lower(pc.ascii_trim(vocab, string.punctuation))

    def sum_per_doc(vocab_values: pa.Array) -> np.ndarray:
        return segment_sums(
            vocab_values.to_numpy(zero_copy_only=False).take(words.codes), words.bounds
        )

    return {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_per_doc(pc.utf8_length(vocab)),
        "n_repeat_words": segment_sums(_repeated_window_mask(words), words.bounds),
        "n_letter_words": sum_per_doc(pc.match_substring_regex(vocab, r"\pL")),
        "n_upper_words": sum_per_doc(pc.utf8_is_upper(vocab)),
        "n_insults": sum_per_doc(
            pc.is_in(normalized_vocab, pa.array(insults, pa.string()))
        ),
    }


def _repeated_window_mask(words: WordBatch, width: int = 3) -> np.ndarray:
    doc_indices = parent_indices(words.bounds)
    starts = np.flatnonzero(doc_indices[width - 1 :] == doc_indices[: 1 - width])
    ngram_ids = doc_indices[starts]
    for offset in range(width):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(doc_indices), bool)
    is_covered[starts[:, None] + np.arange(width)] = True
    return is_covered


def _measure_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    doc_lines = pc.split_pattern(texts, "\n")
    lines = doc_lines.flatten()
    offsets = lengths_to_offsets(doc_lines.value_lengths().to_numpy())
    trimmed = pc.ascii_trim_whitespace(lines)
    lengths = pc.binary_length(trimmed).to_numpy()
    codes = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = pd.Index(
        parent_indices(offsets) * len(lines) + codes
    ).duplicated() & (lengths > 0)
    bullet_masks = [pc.starts_with(trimmed, bullet) for bullet in BULLETS]
    ellipsis_masks = [pc.ends_with(trimmed, ellipsis) for ellipsis in ("...", "…")]
    return {
        "n_lines": segment_sums(lengths > 0, offsets),
        "line_bytes": segment_sums(lengths, offsets),
        "n_dup_lines": segment_sums(is_duplicate, offsets),
        "dup_line_bytes": segment_sums(lengths * is_duplicate, offsets),
        "n_bullet_lines": segment_sums(
            np.asarray(reduce(pc.or_, bullet_masks)), offsets
        ),
        "n_ellipsis_lines": segment_sums(
            np.asarray(reduce(pc.or_, ellipsis_masks)), offsets
        ),
    }
