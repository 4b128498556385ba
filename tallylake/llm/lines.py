"""Exact and fuzzy line deduplication across a corpus, using built-in Spark functions.

Each line is normalized to its lowercase alphabetic words. Lines with the same words share one
normalized form, identified by its first occurrence. Forms in the same bucket are candidate pairs,
which are verified by edit distance. Only the earliest line of each connected component is kept.

Buckets come from SimHash blocks (Manku et al., 2007), which tolerate only a few differing bits, and
MinHash bands over character n-grams (Broder, 1997), which match lines with 20% of the text changed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from functools import partial, reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallylake.llm.documents import (
    KEY_COLUMNS,
    add_document_key,
    run_staged_steps,
    restore_columns,
    filter_repeated_values,
)
from tallylake.llm.line_sketches import (
    FINGERPRINT_COLUMNS,
    iter_band_batches,
    bucket_ngram_width,
    fingerprints_match,
    build_fingerprints,
    build_minhash_sketches,
)
from tallylake.operators.components import find_component_roots
from tallylake.operators.joins import TILE_ROWS, lookup_join, tiled_join
from tallylake.operators.skew import find_hot_keys, repartition_by_hash
from tallylake.operators.staging import source_bytes, stage, stage_result

BLOCK_BITS = 30

# Vote counters for several bits are packed into the lanes of one integer. Lines up to this many
# bytes have too few words to overflow a narrow lane; longer ones get the same SimHash from wide lanes.
_NARROW_LANE_BITS = 10
_WIDE_LANE_BITS = 30
_NARROW_LINE_BYTES = 2_000
_LINE_KEY_COLUMNS = [*KEY_COLUMNS, "line_no"]
_PassQueue = deque[Callable[[], DataFrame]]

# Sentinel salt, used instead of the form id when a bucket is small enough to compare in one task.
_UNSALTED = -1

# Band matching and pair verification run in batches. Each shuffles at most this multiple of the
# total characters in all forms, or the fixed count if that is larger. Neither affects the results.
_BATCH_SHARE, _BATCH_CHARS = 1.5, 2**28

# Cost of one band of one form against the batch budget, in characters.
_BAND_CHARS = 48

# Once staged buckets use this much disk, they are processed and released before the next pass.
_SWEEP_BYTES = 2**27

# Segment size and maximum line length for the pair prefilter. Longer lines share most segments by
# chance, so they bypass the prefilter, which does not change the result.
_PIECE_CHARS, _SCREENED_LENGTH = 4, 4_000

# Unrelated texts need at least one edit per this many characters. Affects performance only.
_PREFIX_CHARS_PER_EDIT = 1.5


def remove_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, blocks: int = 4
) -> DataFrame:
    """Keep only the first line of each duplicate cluster in `text`; add `n_lines` and `n_removed`.

    Two lines are duplicates if their normalized forms are equal, or if they are a candidate pair
    with an edit distance of at most 1 - `similarity` times the longer form's length. Candidates
    share one of `blocks` SimHash blocks, or a MinHash band and about 10% of their MinHash values.
    Candidate generation is probabilistic: recall is about 99% when half of the two lines' n-grams
    are common to both, and lower when edits touch most words or `similarity` is well below 0.8.
    Lines with no letters, including empty lines, are always kept.

    Every input row is returned. A null text has no lines and stays null. Null ids sort last, rows
    with the same id and text count as one document, and output columns overwrite input columns of
    the same name.
    """
    if not 0 < similarity <= 1 or blocks < 1:
        raise ValueError(
            "similarity must be above 0 and at most 1, and blocks positive"
        )
    keyed_docs = add_document_key(docs)
    steps = partial(
        _find_duplicate_lines,
        keyed_docs.select(*KEY_COLUMNS, "text"),
        similarity,
        blocks,
    )
    duplicate_lines = run_staged_steps(docs.sparkSession, steps)

    kept_line_nos = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "surplus")
    deduplicated_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return restore_columns(
        keyed_docs.join(duplicate_lines, KEY_COLUMNS, "left").withColumn(
            "lines", F.split("text", "\n")
        ),
        docs,
        text=F.when(F.col("surplus").isNull(), F.col("text")).otherwise(
            deduplicated_text
        ),
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)).cast("long"),
        n_removed=F.coalesce(F.array_size("surplus"), F.lit(0)).cast("long"),
    )


def compute_line_simhashes(texts: DataFrame, blocks: int) -> DataFrame:
    """Return the key, normalized-form `digest` and `simhash` blocks of each line with a letter.

    Each distinct word votes once per bit, so frequent words do not make long lines look similar.
    """
    # A single shuffle both deduplicates rows and keeps all votes for a line in one task.
    documents = texts.groupBy(*KEY_COLUMNS).agg(F.first("text").alias("text"))
    lines = documents.select(
        *KEY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    is_short = F.octet_length("line") <= _NARROW_LINE_BYTES
    return _count_simhash_votes(
        lines.filter(is_short), blocks, _NARROW_LANE_BITS
    ).union(_count_simhash_votes(lines.filter(~is_short), blocks, _WIDE_LANE_BITS))


def _count_simhash_votes(lines: DataFrame, blocks: int, lane_bits: int) -> DataFrame:
    """Compute SimHash blocks by majority vote, with each word hash covering two blocks.

    `votes_h_s` packs the vote counts for bits s, s + lane_bits, ... of hash h.
    """
    hash_indices = range((blocks + 1) // 2)
    lane_mask = sum(1 << bit for bit in range(0, 2 * BLOCK_BITS, lane_bits))
    vote_sums = [
        F.expr(f"sum(shiftright(hash_{h}, {shift}) & {lane_mask}) AS votes_{h}_{shift}")
        for h in hash_indices
        for shift in range(lane_bits)
    ]
    # Adding this bias sets a lane's top bit if and only if a majority of words voted for it.
    bias = f"({2 ** (lane_bits - 1) - 1} - voters div 2) * {lane_mask}"
    majority_bits = [
        " | ".join(
            f"shiftleft(shiftright(votes_{h}_{shift} + {bias}, {lane_bits - 1}) & {lane_mask}, {shift})"
            for shift in range(lane_bits)
        )
        for h in hash_indices
    ]
    simhash = [
        f"int(shiftright({majority_bits[block // 2]}, {block % 2 * BLOCK_BITS}) & {2**BLOCK_BITS - 1})"
        for block in range(blocks)
    ]
    return (
        lines.select(*_LINE_KEY_COLUMNS, _split_words(F.col("line")).alias("words"))
        .withColumn("digest", F.xxhash64("words"))
        .select(
            *_LINE_KEY_COLUMNS,
            "digest",
            F.explode(F.array_distinct("words")).alias("word"),
        )
        .withColumns({f"hash_{h}": F.xxhash64("word", F.lit(h)) for h in hash_indices})
        .groupBy(*_LINE_KEY_COLUMNS, "digest")
        .agg(F.count("*").alias("voters"), *vote_sums)
        .select(
            *_LINE_KEY_COLUMNS,
            "digest",
            F.array(*map(F.expr, simhash)).alias("simhash"),
        )
    )


def _find_duplicate_lines(
    texts: DataFrame, similarity: float, blocks: int
) -> DataFrame:
    """Return the line numbers to remove from each document."""
    lines = stage_result(partial(_flag_exact_duplicates, texts, blocks))
    forms = lines.filter(~F.col("is_copy")).select(
        F.col("place").alias("form"), "simhash"
    )
    near_duplicates = find_component_roots(
        stage_result(partial(_find_spanning_edges, texts, forms, similarity))
    )
    return (
        lines.filter("is_copy")
        .select("place.*")
        .union(near_duplicates.select("node.*"))
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_list("line_no").alias("surplus"))
    )


def _flag_exact_duplicates(texts: DataFrame, blocks: int) -> DataFrame:
    """Return each line's key (`place`) and `simhash`, with `is_copy` set if its form occurs earlier."""
    lines = stage(compute_line_simhashes(texts, blocks)).select(
        F.struct(*_LINE_KEY_COLUMNS).alias("place"), "digest", "simhash"
    )
    forms = lines.groupBy("digest", "simhash").agg(
        F.min("place").alias("form"), F.count("*").alias("copies")
    )
    is_duplicate = F.coalesce("form", "place") != F.col("place")
    joined = lookup_join(
        lines, forms.filter(F.col("copies") > 1), ["digest", "simhash"]
    )
    return joined.select("place", "simhash", is_duplicate.alias("is_copy"))


def _find_spanning_edges(
    texts: DataFrame, forms: DataFrame, similarity: float
) -> DataFrame:
    """Return a subset of the similarity edges that preserves the connected components.

    No bucket spans two passes, so passes can be processed independently, one or more per sweep.
    """
    normalized_lines = stage(_build_normalized_lines(texts, forms), compression="zstd")
    sketches = stage(build_minhash_sketches(normalized_lines, similarity))
    fingerprints = build_fingerprints(sketches)
    batches = iter_band_batches(
        sketches, _batch_char_budget(_count_characters(normalized_lines)) // _BAND_CHARS
    )
    passes = deque([partial(_find_simhash_collisions, forms, normalized_lines)])
    passes.extend(
        partial(_find_band_collisions, bands, fingerprints, similarity)
        for bands in batches
    )
    edges = []
    while passes:
        edges.append(
            stage_result(
                partial(_run_sweep, passes, normalized_lines, fingerprints, similarity)
            )
        )
    return reduce(DataFrame.union, edges)


def _run_sweep(
    passes: _PassQueue, spellings: DataFrame, outlines: DataFrame, similarity: float
) -> DataFrame:
    """Run the next queued `passes` and return the similarity edges within their buckets.

    Every form in a bucket is compared with the bucket's pivot. Forms that match it are already
    connected and need no pairwise comparison. Only unmatched forms are compared with the other
    members, skipping those in the same `family`, which another bucket's pivot has connected.
    """
    members = stage_result(partial(_pair_with_pivots, passes))
    candidate_forms = stage(
        members.select(F.explode(F.array("form", "other")).alias("form")).distinct()
    )
    spellings = stage(
        spellings.join(candidate_forms, "form", "left_semi"), compression="zstd"
    )
    outlines = stage(outlines.drop("length").join(candidate_forms, "form", "left_semi"))

    pivot_pairs = stage(
        lookup_join(
            members.drop("bucket").distinct(),
            _prefix_with_other(outlines),
            ["other", "width"],
        )
        .join(outlines, ["form", "width"], "left")
        .filter(_is_candidate_pair(similarity))
        .select("form", "other", "length", "other_length", "other_standing")
    )
    pivot_matches = stage_result(
        partial(_verify_candidate_pairs, pivot_pairs, spellings, similarity)
    )
    pivot_assignments = (
        pivot_pairs.join(pivot_matches, ["form", "other"], "left_semi")
        .groupBy("form")
        .agg(F.max(F.struct("other_standing", "other"))["other"].alias("family"))
    )
    members = stage(
        members.join(
            pivot_matches.withColumn("is_accepted", F.lit(True)),
            ["form", "other"],
            "left",
        ).select("bucket", "form", "width", "length", "is_accepted")
    )
    is_unmatched = F.col("is_accepted").isNull()
    unresolved_buckets = members.filter(is_unmatched).select("bucket").distinct()
    members = stage(
        lookup_join(members, unresolved_buckets, ["bucket"], "left_semi")
        .join(pivot_assignments, "form", "left")
        .withColumn("family", F.coalesce("family", "form"))
        .join(outlines, ["form", "width"], "left")
    )
    unmatched = _prefix_with_other(
        members.filter(is_unmatched).drop("width", "is_accepted")
    )
    remaining_pairs = tiled_join(members, unmatched, ["bucket"]).filter(
        (F.col("family") != F.col("other_family"))
        & (F.col("is_accepted") | (F.col("form") < F.col("other")))
        & _is_candidate_pair(similarity)
    )
    return pivot_matches.union(
        _verify_candidate_pairs(remaining_pairs, spellings, similarity)
    ).select("place", "other_place")


def _prefix_with_other(forms: DataFrame) -> DataFrame:
    """Rename the columns of `forms` for use as the right side of a pair join."""
    renames = {
        name: f"other_{name}" for name in ("length", "family", *FINGERPRINT_COLUMNS)
    }
    return forms.withColumnsRenamed({"form": "other", **renames})


def _is_candidate_pair(
    similarity: float, left_prefix: str = "", right_prefix: str = "other_"
) -> Column:
    """Check whether a pair passes the length and fingerprint filters, given its column prefixes."""
    length = F.col(f"{left_prefix}length")
    other_length = F.col(f"{right_prefix}length")
    return _passes_length_filter(length, other_length, similarity) & fingerprints_match(
        left_prefix, right_prefix
    )


def _passes_length_filter(
    length: Column, other_length: Column, similarity: float
) -> Column:
    max_edits = _max_edit_distance(F.greatest(length, other_length), similarity)
    return F.abs(length - other_length) <= max_edits


def _max_edit_distance(max_length: Column, similarity: float) -> Column:
    return F.floor(max_length * (1 - similarity) + 1e-9).cast("int")


def _pair_with_pivots(passes: _PassQueue) -> DataFrame:
    """Pair each non-pivot member of a `bucket` with the bucket's pivot, stored as `other`."""
    members = stage_result(partial(_build_bucket_members, passes))
    pivot = F.max(F.struct("standing", "form", "length"))
    pivots = members.groupBy("bucket").agg(
        pivot["form"].alias("other"),
        pivot["length"].alias("other_length"),
        pivot["standing"].alias("other_standing"),
    )
    pivot_pairs = lookup_join(members.drop("standing"), pivots, ["bucket"])
    return pivot_pairs.filter(F.col("form") != F.col("other"))


def _build_bucket_members(passes: _PassQueue) -> DataFrame:
    """Return the forms in each shared `bucket` and their pivot score (`standing`). Consumes `passes`."""
    pass_results = []
    while passes and sum(map(source_bytes, pass_results)) < _SWEEP_BYTES:
        pass_results.append(stage_result(passes.popleft()))
    collisions = reduce(DataFrame.unionByName, pass_results).repartition("form")
    members = collisions.groupBy("bucket", "form", "width", "length").agg(
        F.sum("standing").alias("standing")
    )
    # The form with the largest buckets is the most central among its near duplicates.
    return members.withColumn(
        "standing", F.sum("standing").over(Window.partitionBy("form"))
    )


def _find_simhash_collisions(forms: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return the forms that collide in a SimHash block `bucket`. These rows have no fingerprint."""
    blocks = forms.select("form", F.posexplode("simhash").alias("block", "bits"))
    bucket = F.col("block").cast("long") * 2**BLOCK_BITS + F.col("bits")
    members = filter_repeated_values(
        blocks.select("form", bucket).toDF("place", "bucket"), "bucket"
    )
    lengths = spellings.select("place", "form", F.lit(0).alias("width"), "length")
    members = members.select("place", "bucket", F.log("frequency").alias("standing"))
    return members.join(lengths, "place").drop("place")


def _find_band_collisions(
    bands: DataFrame, outlines: DataFrame, similarity: float
) -> DataFrame:
    """Return the forms in each `bucket` of `bands` that have a candidate match in that bucket.

    Oversized buckets keep all their forms and are left to the pivot comparison and tiled join. Other
    buckets are rekeyed by their remaining forms, so bands with the same members collapse into one.
    """
    key = ["bucket", "apart", "width", "bands"]
    is_oversized = F.col("apart") != _UNSALTED
    # Merge identical buckets before the fingerprint join makes the rows wider.
    collisions = stage(_prefilter_band_collisions(bands, similarity)).repartition(
        "form", "width"
    )
    members = collisions.groupBy("bucket", "apart", "form", "width").agg(
        F.count("*").alias("bands")
    )
    members = stage(members.join(outlines, ["form", "width"]))
    is_candidate = _is_different_form() & _is_candidate_pair(
        similarity, "own.", "others."
    )
    candidates = _self_semi_join(
        members, key, (F.col("own.apart") != _UNSALTED) | is_candidate
    )

    bucket_window = Window.partitionBy(*key)
    bucket_size = F.when(is_oversized, TILE_ROWS).otherwise(
        F.count("*").over(bucket_window)
    )
    return candidates.select(
        _bucket_key(is_oversized, bucket_window),
        "form",
        "width",
        "length",
        (F.col("bands") * F.log(bucket_size)).alias("standing"),
    )


def _prefilter_band_collisions(bands: DataFrame, similarity: float) -> DataFrame:
    """Keep rows that are in a hot bucket or share a bucket with a form of similar length.

    Rows in oversized buckets are salted with their form id, stored as `apart`.
    """
    hot_keys = find_hot_keys(bands, ["bucket"])
    key, is_hot = ["bucket"], F.lit(False)
    if hot_keys:
        key = ["bucket", "piece"]
        is_hot = hot_keys.include(["bucket"])
        bands = bands.withColumn(
            "piece", F.pmod(F.xxhash64("form"), hot_keys.pieces(["bucket"]))
        )
    bucket_window = Window.partitionBy(*key)
    # If any length in a bucket passes the filter, an adjacent one in sort order does too.
    has_shorter, has_longer = [
        _passes_length_filter(
            F.col("length"),
            offset_fn("length").over(bucket_window.orderBy("length")),
            similarity,
        )
        for offset_fn in (F.lag, F.lead)
    ]
    collisions = bands.withColumn("stays", is_hot | has_shorter | has_longer).filter(
        "stays"
    )
    is_oversized = is_hot | (F.count("*").over(bucket_window) > TILE_ROWS)
    salt = F.when(is_oversized, F.col("form")).otherwise(_UNSALTED).alias("apart")
    return collisions.withColumn("width", bucket_ngram_width()).select(
        salt, "form", "width", _bucket_key(is_oversized, bucket_window)
    )


def _bucket_key(is_oversized: Column, bucket_window: WindowSpec) -> Column:
    members_hash = F.bit_xor(F.xxhash64("form", "width")).over(bucket_window)
    return F.when(is_oversized, F.col("bucket")).otherwise(members_hash).alias("bucket")


def _self_semi_join(df: DataFrame, key: list[str], condition: Column) -> DataFrame:
    """Semi-join `df` (aliased `own`) to itself (aliased `others`) on `key` and `condition`.

    No columns are renamed, since that would stop the two sides from reusing one shuffle.
    """
    key_conditions = [F.col(f"own.{name}") == F.col(f"others.{name}") for name in key]
    others = df.alias("others").hint("merge")
    return df.alias("own").join(others, [*key_conditions, condition], "left_semi")


def _is_different_form() -> Column:
    return F.col("own.form") != F.col("others.form")


def _build_normalized_lines(texts: DataFrame, forms: DataFrame) -> DataFrame:
    """Return each form's compact id (`form`), `place`, normalized text (`spelling`) and `length`.

    The ids are stable only after the result is staged.
    """
    line_numbers = (
        forms.select("form.*")
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_set("line_no").alias("numbers"))
    )
    documents = (
        repartition_by_hash(texts, *KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(F.first("text").alias("text"))
    )
    normalized_text = F.array_join(_split_words(F.get("lines", "line_no")), " ")
    return (
        documents.join(line_numbers, KEY_COLUMNS)
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("line_no", F.explode("numbers"))
        .select(
            F.monotonically_increasing_id(),
            F.struct(*_LINE_KEY_COLUMNS),
            normalized_text,
        )
        .toDF("form", "place", "spelling")
        .withColumn("length", F.length("spelling"))
    )


def _verify_candidate_pairs(
    pairs: DataFrame, spellings: DataFrame, similarity: float
) -> DataFrame:
    """Return the distinct pairs that meet `similarity`, given pairs that pass `_is_candidate_pair`."""
    max_edits = _max_edit_distance(F.greatest("length", "other_length"), similarity)
    single_byte_lines = spellings.withColumn(
        "spelling", to_single_byte_chars(F.col("spelling"))
    )
    screened = stage_result(
        partial(
            _filter_pairs_in_batches, screen_pairs, pairs, single_byte_lines, max_edits
        )
    )
    return _filter_pairs_in_batches(
        _filter_similar_pairs, screened, spellings, max_edits
    )


def _filter_pairs_in_batches(
    judge: Callable[[DataFrame, Column], DataFrame],
    pairs: DataFrame,
    spellings: DataFrame,
    allowed: Column,
) -> DataFrame:
    """Join the distinct pairs to both normalized texts and filter them with `judge`.

    With their texts attached, pairs can be many times the size of the corpus. Forms are therefore
    partitioned into groups, and only the pairs between two groups are on disk at a time.
    """
    other_lines = spellings.toDF(
        "other", "other_place", "other_spelling", "other_length"
    )
    num_groups = _compute_group_count(pairs, spellings)
    batches = []
    for left_group, right_group in product(range(num_groups), repeat=2):
        in_left = F.col("form") % num_groups == left_group
        in_right = F.col("other") % num_groups == right_group
        batch_pairs = (
            pairs.filter(in_left & in_right).select("form", "other").distinct()
        )
        with_other_text = repartition_by_hash(
            batch_pairs.join(other_lines.filter(in_right), "other"), "form"
        )
        batches.append(
            stage(
                judge(with_other_text.join(spellings.filter(in_left), "form"), allowed)
            )
        )
    return reduce(DataFrame.union, batches)


def _compute_group_count(pairs: DataFrame, spellings: DataFrame) -> int:
    """Return the smallest group count at which two groups plus one text per pair fit in a batch."""
    distinct_pairs = F.approx_count_distinct(F.xxhash64("form", "other"))
    pair_chars = pairs.agg(distinct_pairs * F.avg("other_length")).first()[0] or 0
    total_chars = _count_characters(spellings)
    return next(
        n
        for n in count(1)
        if 2 * total_chars / n + pair_chars / n**2 <= _batch_char_budget(total_chars)
    )


def _count_characters(spellings: DataFrame) -> int:
    return spellings.agg(F.sum("length")).first()[0] or 0


def _batch_char_budget(total_chars: int) -> int:
    """Return how many characters one batch may shuffle, given `total_chars` across all forms."""
    return max(int(_BATCH_SHARE * total_chars), _BATCH_CHARS)


def screen_pairs(pairs: DataFrame, allowed: Column) -> DataFrame:
    """Prefilter pairs, keeping all those within `allowed` edits and few false positives.

    Both texts must be encoded with `to_single_byte_chars`. The longer one is split into segments.
    An edit affects at most one segment, so all but `allowed` of them also occur in the shorter text.
    This still holds when each segment may shift by no more characters than there are segments before
    it, and likewise from the end (based on Li et al., "Pass-Join", 2011).
    """
    pair_columns = ["form", "other", "length", "other_length"]
    max_length = F.greatest("length", "other_length")
    min_length = F.least("length", "other_length")
    is_left_longer = F.col("length") == max_length
    capped_size = F.least(F.lit(_PIECE_CHARS), (max_length / (allowed + 1)).cast("int"))
    oriented_pairs = pairs.select(
        *pair_columns,
        F.when(is_left_longer, F.col("spelling"))
        .otherwise(F.col("other_spelling"))
        .alias("long"),
        F.when(is_left_longer, F.col("other_spelling"))
        .otherwise(F.col("spelling"))
        .alias("short"),
        allowed.alias("edits"),
        (max_length - min_length).alias("excess"),
        ((allowed - max_length + min_length) / 2).cast("int").alias("slack"),
        # Lines that bypass the prefilter get one empty segment, which always matches.
        F.when(max_length <= _SCREENED_LENGTH, capped_size).otherwise(0).alias("size"),
    )
    size = F.col("size")
    length_diff = F.col("excess")
    slack = F.col("slack")
    segments_before = F.col("piece")
    segments_after = F.col("pieces") - 1 - F.col("piece")
    max_left_shift = F.least(
        segments_before, length_diff + segments_after, length_diff + slack
    )
    max_right_shift = F.least(segments_before, segments_after - length_diff, slack)
    start = segments_before * size + 1
    search_window = F.col("short").substr(
        start - max_left_shift, max_left_shift + size + max_right_shift
    )
    return (
        oriented_pairs.withColumn(
            "pieces", F.when(size > 0, (max_length / size).cast("int")).otherwise(1)
        )
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .filter(F.contains(search_window, F.col("long").substr(start, size)))
        .groupBy(*pair_columns, (F.col("pieces") - F.col("edits")).alias("needed"))
        .count()
        .filter(F.col("count") >= F.col("needed"))
        .select(*pair_columns)
    )


def to_single_byte_chars(text: Column) -> Column:
    """Encode each code point as its low byte. Collisions never increase the edit distance."""
    utf32_bytes = F.decode(F.encode(text, "UTF-32"), "ISO-8859-1")
    low_bytes = F.regexp_replace(utf32_bytes, "(?s)...(.)", "$1")
    encoded = F.encode(
        F.when(text.rlike(r"[^\x00-\xFF]"), low_bytes).otherwise(text), "ISO-8859-1"
    )
    return F.when(
        F.length(text) == F.octet_length(text), text.cast("binary")
    ).otherwise(encoded)


def _filter_similar_pairs(pairs: DataFrame, allowed: Column) -> DataFrame:
    is_similar = F.when(edit_distance_upper_bound() <= allowed, True).otherwise(
        is_within_edit_distance(allowed)
    )
    edge = F.struct("form", "other", "place", "other_place")
    # Use a generator, not a filter, so the expensive check runs after the shuffle that distributes it.
    return pairs.withColumn("other_words", F.split("other_spelling", " ")).select(
        F.inline(F.when(is_similar, F.array(edge)))
    )


def is_within_edit_distance(allowed: Column) -> Column:
    """Check whether the edit distance between `spelling` and `other_spelling` is at most `allowed`.

    Trimming the same number of trailing characters from both texts never increases their distance.
    Comparing prefixes first therefore rejects unrelated lines cheaply, with no false negatives.
    """

    def is_within_limit(trim_chars: Column | int) -> Column:
        prefixes = [
            F.left(name, F.length(name) - trim_chars)
            for name in ("spelling", "other_spelling")
        ]
        return F.call_function("levenshtein", *prefixes, allowed) >= 0

    max_length = F.greatest(F.length("spelling"), F.length("other_spelling"))
    prefix_length = (_PREFIX_CHARS_PER_EDIT * allowed).cast("int") + 4
    return is_within_limit(max_length - prefix_length) & is_within_limit(0)


def edit_distance_upper_bound() -> Column:
    """Return an upper bound on the edit distance, so most pairs skip the quadratic computation.

    Each word of `spelling` is greedily matched to the next equal word in `other_words`, widening the
    lookahead after every miss. Text between two matches counts as fully replaced.
    """

    def make_state(*values: Column | int) -> Column:
        names = ("at", "misses", "gap", "edits")
        return F.struct(
            *[F.lit(value).alias(name) for value, name in zip(values, names)]
        )

    def edits_after_gap(acc: Column, skipped_words: Column) -> Column:
        other_gap = F.concat_ws(
            " ", F.slice("other_words", acc.at, skipped_words), F.lit("")
        )
        return acc.edits + F.greatest(acc.gap, F.length(other_gap))

    def align_word(acc: Column, word: Column) -> Column:
        aligned_state = make_state(acc.at + 1, 0, 0, acc.edits + acc.gap)
        lookahead = F.slice("other_words", acc.at, 2 * acc.misses + 2)
        match_pos = F.array_position(lookahead, word).cast("int")
        hit_state = make_state(
            acc.at + match_pos, 0, 0, edits_after_gap(acc, match_pos - 1)
        )
        miss_state = make_state(
            acc.at, acc.misses + 1, acc.gap + F.length(word) + 1, acc.edits
        )
        matches_next = F.try_element_at("other_words", acc.at) == word
        return (
            F.when(matches_next, aligned_state)
            .when(match_pos > 0, hit_state)
            .otherwise(miss_state)
        )

    words = F.split("spelling", " ")
    other_word_count = F.size("other_words")
    return F.aggregate(
        words,
        make_state(1, 0, 0, 0),
        align_word,
        lambda acc: edits_after_gap(acc, other_word_count),
    )


def _split_words(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{M}]+"), "")
