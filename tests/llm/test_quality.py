"""Test document quality metrics, failure bitmasks, policies and rule ablations."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallylake.llm import queries
from tallylake.llm.quality import (
    POLICIES,
    RULES,
    compute_rule_ablations,
    passes_policy,
    evaluate_quality_rules,
    rule_mask,
)
from tests.llm.corpora import (
    collect_sorted_by_id,
    create_corpus,
    generate_text,
    records,
    run_reference_sql,
)
from tests.support import get_data_dir

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Synthetic low-quality texts, keyed by the rule each one should fail.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(2, 30)} {generate_text(2, 30)}",
    "odd_word_length": " ".join(word * 3 for word in generate_text(3, 60).split()),
    "many_symbols": generate_text(4, 60).replace(" ", "$$ "),
    "few_letters": " ".join(map(str, range(1000, 1060))),
    "shouting": generate_text(5, 60).upper(),
    "repeated_lines": generate_text(6, 60)
    + "\nsubscribe-to-our-weekly-newsletter-today" * 8,
    "bullet_list": "\n".join(f"• {generate_text(n, 10)}" for n in range(6)),
    "cut_off_lines": "\n".join(f"{generate_text(n, 10)}..." for n in range(6)),
    "abusive": f"Stupid {generate_text(7, 60)} idiot!",
}


def compute_reference_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return [
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "É",
        "😀#",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\xa0",
        "\x00",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n ",
        "a a a a",
        "a b",
        "c a b c",
        generate_text(0, 100_000) * 2,
    ]
    actual = [
        [row[name] for name in BASE_METRICS]
        for row in collect_sorted_by_id(
            evaluate_quality_rules(create_corpus(spark, texts))
        )
    ]
    assert actual == [compute_reference_metrics(text) for text in texts]


def test_each_rule_sets_its_own_failure_bit(spark):
    quality_df = evaluate_quality_rules(
        create_corpus(spark, [*LOW_QUALITY_TEXTS.values(), generate_text(9, 60)])
    )
    assert list(LOW_QUALITY_TEXTS) == list(RULES)
    assert [row["failures"] for row in collect_sorted_by_id(quality_df)] == [
        *(rule_mask([rule]) for rule in LOW_QUALITY_TEXTS),
        0,
    ]


def test_ablation_matches_policy_with_rule_removed(spark):
    quality_df = evaluate_quality_rules(
        create_corpus(
            spark, [*LOW_QUALITY_TEXTS.values(), generate_text(9, 60), "$$ $$", None]
        )
    )
    failure_masks = [row["failures"] for row in records(quality_df)]
    ablations = records(compute_rule_ablations(quality_df))
    assert len(ablations) == sum(map(len, POLICIES.values()))
    for row in ablations:
        policy = set(POLICIES[row["version"]])
        assert row["n_kept"] == sum(
            not mask & rule_mask(policy) for mask in failure_masks
        )
        num_kept_without_rule = sum(
            not mask & rule_mask(policy - {row["rule"]}) for mask in failure_masks
        )
        assert row["n_kept"] + row["n_regained"] == num_kept_without_rule
    assert quality_df.filter(passes_policy(POLICIES[3])).count() == 1
    assert compute_rule_ablations(quality_df.filter(F.lit(False))).isEmpty()


def test_supports_custom_non_english_insult_list(spark):
    quality_df = evaluate_quality_rules(
        create_corpus(spark, ["Écervelé, idiot écervelé!"]), insults=["écervelé"]
    )
    assert records(quality_df)[0]["n_insults"] == 2


def test_job_keeps_clean_and_drops_low_quality_documents(spark):
    data_dir = get_data_dir("sf0.1")
    results_by_id = {
        row["doc_id"]: row for row in records(queries.quality_verdicts(spark, data_dir))
    }
    labels = run_reference_sql(
        data_dir,
        "SELECT doc_id, quality = 1 FROM labels WHERE quality = 0 OR toxic = 0",
    )
    predictions_and_labels = [
        (results_by_id[i]["kept"], is_clean)
        for i, is_clean in labels
        if not results_by_id[i]["base_failed"]
    ]
    confusion_matrix = Counter(predictions_and_labels)
    assert confusion_matrix[False, True] < 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[True, False] < 0.05 * confusion_matrix[False, False]
    assert not any(row["kept"] and row["base_failed"] for row in results_by_id.values())
