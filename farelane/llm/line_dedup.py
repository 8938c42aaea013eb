"""Near-duplicate line removal using an exact set-similarity join built only from DataFrame functions.

Each line is treated as a set of words. A line is removed if its Jaccard similarity to any earlier line in the corpus,
retained or not, is at least the threshold. Lines are ordered by document id, then by position in the document.

The join follows PPJoin (Xiao et al., 2008). Words are sorted rarest first, and similar lines must share words in
short *prefixes* of that order. Candidate pairs go through a *length* and a *positional* filter and are then verified
on their full word sets. In a large corpus even a rare word occurs in many lines, so a stronger prefix filter is used
(Wang et al., 2016): with words partitioned into m classes and prefixes extended by m words, similar lines must share
two prefix words from the same class. These word pairs are the *signatures* used as join keys.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from farelane.functions.sql import (
    with_columns,
    literal,
    aliased_columns,
    select_expressions,
)
from farelane.llm.scratch import ScratchDirectory, broadcast_if_small, store
from farelane.llm.text import let, long_array, collapse_whitespace

FREQUENCY_BUCKETS = 2**16

# Signatures that reach the threshold in a 1/SAMPLING_MODULUS sample are salted. These settings only affect performance.
SAMPLING_MODULUS = 128
HOT_SIGNATURE_SAMPLE_THRESHOLD = 3
MAX_HOT_SIGNATURES = 100_000
ROUND_GROWTH_FACTOR = 64
BITMAP_PARTS = 2

_WHITE_SPACE = literal(" \t\v\f\r")
_WORDS = "split(text, ' ')"
_HASHES = f"array_distinct(transform({_WORDS}, word -> xxhash64(word)))"
_LOW_32_BITS_MASK = 2**32 - 1
_NO_WORD_SENTINEL = 2**62

# A shape packs three counts of this bit width. Lines that would overflow it get a wildcard that passes every filter.
_COUNT_BITS = 21
_WILDCARD_SHAPE = 1
_HASH_BUCKET_EXPR = f"hash & {FREQUENCY_BUCKETS - 1}"


def _ceil_fraction(fraction: Fraction, size: str) -> str:
    """Return SQL for the ceiling of ``fraction`` times ``size``, without rounding error."""
    return f"((bigint({size}) * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator})"


def _min_overlap(threshold: Fraction, size: str, other_size: str) -> str:
    return _ceil_fraction(threshold / (1 + threshold), f"{size} + {other_size}")


def _level(threshold: Fraction, size: str) -> str:
    """Return SQL for the level of pairs whose shorter line has ``size`` words, or -1 if one shared word may suffice.

    A level has 4 ^ level classes. Using slightly more classes than the number of unmatched words a line may have
    yields few signatures, made up of rare words.
    """
    max_unmatched = f"{size} - {_ceil_fraction(threshold, size)}"
    num_classes = f"least({_min_overlap(threshold, size, size)} - 1, greatest(3 * ({max_unmatched}), 1))"
    return f"if({num_classes} < 1, -1, int((length(bin({num_classes})) - 1) DIV 2))"


def _num_classes(level: str) -> str:
    return f"shiftleft(1, 2 * greatest({level}, 0))"


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return distinct non-blank lines, whitespace-normalized, with an id (``line``) and first occurrence (``place``).

    ``turn`` is an approximate numeric sort key for ``place``: an earlier line's value is never more than 1 higher.
    """
    # Explode the hash so it is computed once per document. Codegen would evaluate a plain column once per line.
    lines = docs.selectExpr(
        "doc_id", "explode(array(xxhash64(text))) AS edition", "text"
    ).selectExpr(
        "doc_id",
        "edition",
        rf"posexplode(split({collapse_whitespace('text')}, '\n')) AS (line_no, text)",
    )
    non_blank = with_columns(lines, text="trim(text)").filter("text != ''")
    first_seen = non_blank.groupBy("text").agg(
        *aliased_columns(place="min(struct(doc_id, edition, line_no))")
    )
    has_integer_ids = isinstance(lines.schema[0].dataType, IntegralType)
    doc_key = f"coalesce(place.doc_id, {-(2**63)})" if has_integer_ids else "0"
    return with_columns(
        first_seen,
        line="monotonically_increasing_id()",
        turn=f"{doc_key} + place.line_no / {2**31}",
    )


def _build_frequency_lookup(lines: DataFrame) -> str:
    """Return SQL for a fixed-size array of the log-scaled word frequency of each hash bucket across all lines."""
    hashes = select_expressions(
        select_expressions(lines, word=f"explode({_WORDS})"), hash="xxhash64(word)"
    )
    bucket_counts = dict(hashes.groupBy(F.expr(_HASH_BUCKET_EXPR)).count().collect())
    return long_array(
        int(2 * math.log2(bucket_counts.get(bucket, 1)))
        for bucket in range(FREQUENCY_BUCKETS)
    )


def _signatures(
    lines: DataFrame, frequency_lookup: str, threshold: Fraction
) -> DataFrame:
    """Generate each line's signatures, along with the line's ``turn`` and a ``shape``.

    ``shape`` packs the line's size, the number of classes that occur before the signature's second word, and the
    number of words after it.
    """
    # Encode each word as its frequency score followed by 56 hash bits, so that sorting puts the rarest first.
    # No value is null; ``coalesce`` marks the elements non-nullable so that Spark sorts them without boxing.
    sort_key = f"shiftleft({frequency_lookup}[{_HASH_BUCKET_EXPR}], 56) | shiftrightunsigned(hash, 8)"
    ranked = f"sort_array(transform({_HASHES}, hash -> coalesce({sort_key}, 0)))"
    df = with_columns(
        select_expressions(lines, line="line", turn="turn", ranked=ranked),
        size="size(ranked)",
    )
    min_match_size = _ceil_fraction(threshold, "size")
    levels = (
        f"sequence({_level(threshold, min_match_size)}, {_level(threshold, 'size')})"
    )
    df = with_columns(
        df, level=f"explode({levels})", spare=f"int(size - {min_match_size})"
    )
    # Where one shared word may suffice, prepend a common dummy word so that the lines still share a word pair.
    df = with_columns(
        df,
        ranked="if(level < 0, concat(array(0L), ranked), ranked)",
        classes=_num_classes("level"),
    )
    # Explode the mask so it is not inlined into the lambda and recomputed for every word.
    df = with_columns(df, mask="explode(array(classes - 1L))")
    prefix = "slice(ranked, 1, spare + classes + 1)"
    class_and_pos = "shiftleft(word & mask, 32) | at"
    df = with_columns(
        df,
        dealt=f"sort_array(transform({prefix}, (word, at) -> coalesce({class_and_pos}, 0)))",
    )

    def has_same_class(lag: int | str) -> str:
        return f"(own ^ get(dealt, slot - {lag})) <= {_LOW_32_BITS_MASK}"

    # A word preceded by another of its class either ends a shared signature or counts against the ``spare`` unmatched
    # words allowed. The first signature shared by similar lines therefore ends within the first spare + 1 such words.
    ends = f"transform(dealt, (own, slot) -> if({has_same_class(1)}, shiftleft(own, 32) | slot, {_NO_WORD_SENTINEL}))"
    df = with_columns(
        df,
        ends=f"array_remove(slice(sort_array({ends}), 1, spare + 1), {_NO_WORD_SENTINEL})",
    )
    df = df.selectExpr("*", "posexplode_outer(ends) AS (earlier_ends, end)").filter(
        "end IS NOT NULL"
    )
    df = with_columns(
        with_columns(df, slot=f"int(end & {_LOW_32_BITS_MASK})"), own="dealt[slot]"
    )
    max_lag_cases = " ".join(
        f"WHEN ({has_same_class(lag + 1)}) IS NOT TRUE THEN {lag}"
        for lag in (1, 2, 4, 8, 16)
    )
    df = with_columns(
        df, back=f"explode(sequence(1, CASE {max_lag_cases} ELSE slot END))"
    )
    # Without ``coalesce``, Spark infers an IsNotNull filter on ``dealt`` and recomputes the array to evaluate it.
    df = df.filter(f"coalesce({has_same_class('back')}, false)")
    first_pos = f"int(dealt[slot - back] & {_LOW_32_BITS_MASK})"
    second_pos = "int(shiftright(end, 32))"
    counts = (
        "size",
        f"{second_pos} - earlier_ends",
        f"size(ranked) - {second_pos} - 1",
    )
    packed = " | ".join(
        f"shiftleft(bigint({count}), {_COUNT_BITS * i})"
        for i, count in enumerate(reversed(counts))
    )
    shape = f"if(size < {2**_COUNT_BITS}, {packed}, {_WILDCARD_SHAPE})"
    signature = f"xxhash64(level, ranked[{first_pos}], ranked[{second_pos}])"
    return select_expressions(
        df, signature=signature, line="line", turn="turn", shape=shape
    )


def _passes_length_and_position_filters(
    shape: str, other_shape: str, threshold: Fraction
) -> str:
    """Return a SQL predicate applying the length and positional filters to two lines that share a signature."""
    sizes, classes_before, words_after = (
        [
            f"(shiftright({packed}, {_COUNT_BITS * i}) & {2**_COUNT_BITS - 1})"
            for packed in (shape, other_shape)
        ]
        for i in (2, 1, 0)
    )
    shorter, longer = (f"{func}({', '.join(sizes)})" for func in ("least", "greatest"))
    # Before the end of their first shared signature, two lines share at most one word per class.
    max_overlap = (
        f"least({', '.join(classes_before)}) + 1 + least({', '.join(words_after)})"
    )
    passes = f"{shorter} >= {_ceil_fraction(threshold, longer)} AND {max_overlap} >= {_min_overlap(threshold, *sizes)}"
    return f"({passes} OR least({shape}, {other_shape}) = {_WILDCARD_SHAPE})"


def _rank_signature_entries(
    lines: DataFrame, threshold: Fraction, scratch: ScratchDirectory
) -> DataFrame:
    """Return the ``_signatures`` rows that can yield a candidate pair, with each signature's line count in ``lines``.

    ``rank`` is the line's zero-based position in its signature group, and ``first`` is the group's first line if it
    passes the filters. Ranks only determine search order, so they may be approximate.

    Hot signatures found by sampling are already known to be shared, so their rows are spread over tasks to avoid skew.
    """
    frequency_lookup = _build_frequency_lookup(lines)
    sampled = _signatures(
        lines.filter(f"xxhash64(line) % {SAMPLING_MODULUS} = 0"),
        frequency_lookup,
        threshold,
    )
    frequent = (
        sampled.groupBy("signature")
        .count()
        .filter(f"count >= {HOT_SIGNATURE_SAMPLE_THRESHOLD}")
    )
    hot_signatures = scratch.store(
        frequent.orderBy(F.desc("count")).limit(MAX_HOT_SIGNATURES), "hot_signatures"
    )
    # This is the only large shuffle, so avoid extra columns: salt a hot row's key and flag it by negating its shape.
    entries = with_columns(
        _signatures(lines, frequency_lookup, threshold).join(
            F.broadcast(hot_signatures), "signature", "left"
        ),
        signature="if(count IS NULL, signature, signature ^ (line + 1))",
        shape="if(count IS NULL, shape, -shape)",
    ).drop("count")
    shared = with_columns(
        entries, lines="count(*) OVER (PARTITION BY signature)"
    ).filter("lines > 1 OR shape < 0")
    window = "OVER (PARTITION BY signature ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    shared = with_columns(
        shared,
        rank=f"row_number() {window} - 1L",
        first=f"first(line) {window}",
        other=f"first(shape) {window}",
    )
    first_candidate = f"if(rank > 0 AND {_passes_length_and_position_filters('abs(shape)', 'abs(other)', threshold)}, first, NULL)"
    shared = with_columns(shared, first=first_candidate)
    candidates = shared.filter(
        "first IS NOT NULL OR rank > 0 AND lines > 2 OR shape < 0"
    )
    shared = scratch.store(candidates.drop("other"), "shared")

    skewed = with_columns(
        shared.filter("shape < 0"), signature="signature ^ (line + 1)", shape="-shape"
    ).drop("lines")
    aggregations = aliased_columns(
        lines="count(*)", last="max(turn)", top="min(struct(turn, line, shape))"
    )
    group_stats = skewed.groupBy("signature").agg(*aggregations)
    skewed = skewed.join(
        F.broadcast(scratch.store(group_stats, "hot_groups")), "signature"
    )
    rank = "if(line = top.line, 0, greatest(bigint((lines - 1) * try_divide(turn - top.turn, last - top.turn)), 1))"
    skewed = with_columns(
        with_columns(skewed, rank=rank, first="top.line", other="top.shape"),
        first=first_candidate,
    )
    columns = ("signature", "line", "turn", "shape", "lines", "rank", "first")
    return (
        shared.filter("shape > 0")
        .select(*columns)
        .union(scratch.store(skewed.select(*columns), "spread"))
    )


def _bitmap_part(part: int) -> str:
    """Return SQL for 64 bits of the ``words`` bitmap. Lambdas are interpreted, so bit masks use a lookup table."""
    width = 64 * BITMAP_PARTS
    bit_masks = ", ".join(
        f"shiftleft(1L, {bit % 64})" if bit // 64 == part else "0L"
        for bit in range(width)
    )
    return f"aggregate(words, 0L, (bits, word) -> bits ^ array({bit_masks})[word & {width - 1}])"


def _word_sets(
    lines: DataFrame, wanted: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return each ``wanted`` line's hashed ``words``, ``size`` and bitmap ``bits``, where each word toggles one bit."""
    selected = lines.join(
        broadcast_if_small(scratch.store(wanted.distinct(), "wanted")),
        "line",
        "left_semi",
    )
    sets = select_expressions(selected, line="line", place="place", words=_HASHES)
    return with_columns(
        sets,
        size="size(words)",
        bits=f"array({', '.join(map(_bitmap_part, range(BITMAP_PARTS)))})",
    )


def _passes_bitmap_filter(threshold: Fraction) -> str:
    """Return SQL checking that ``a`` and ``b`` differ in no more bits than they may in words (Sandes et al., 2020)."""
    hamming_distance = " + ".join(
        f"bit_count(a.bits[{i}] ^ b.bits[{i}])" for i in range(BITMAP_PARTS)
    )
    return f"{hamming_distance} <= a.size + b.size - 2 * {_min_overlap(threshold, 'a.size', 'b.size')}"


def _verified(
    pairs: DataFrame, lines: DataFrame, threshold: Fraction, scratch: ScratchDirectory
) -> DataFrame:
    """Return the later line of each materialized (``line``, ``other``) pair whose similarity meets the threshold."""
    word_sets = scratch.store(
        _word_sets(
            lines,
            select_expressions(pairs, line="explode(array(line, other))"),
            scratch,
        ),
        "sets",
    )
    left = word_sets.alias("a")
    right = word_sets.withColumnRenamed("line", "other").alias("b")
    candidates = (
        pairs.join(left, "line")
        .join(right, "other")
        .filter(_passes_bitmap_filter(threshold))
    )
    candidates = broadcast_if_small(
        scratch.store(candidates.select("line", "other"), "close")
    )
    joined = candidates.join(left, "line").join(
        candidates.join(right, "other"), ["line", "other"]
    )
    required_overlap = _min_overlap(threshold, "a.size", "b.size")
    matches = joined.filter(
        f"size(array_intersect(a.words, b.words)) >= {required_overlap}"
    )
    return select_expressions(
        matches, line="if(a.place > b.place, line, other)"
    ).distinct()


def _find_near_duplicate_lines(
    lines: DataFrame, threshold: Fraction, scratch: ScratchDirectory
) -> DataFrame:
    """Return the ids of the distinct lines that are near-duplicates of an earlier line.

    Lines sharing a signature are compared with the group's first line, then with progressively larger rank ranges.
    A line stops probing once it has an earlier match, so a large near-duplicate cluster never generates all its pairs.
    """
    entries = _rank_signature_entries(lines, threshold, scratch)
    pairs = scratch.store(
        select_expressions(
            entries.filter("first IS NOT NULL"), line="line", other="first"
        ).distinct(),
        "pairs",
    )
    duplicates = scratch.store(_verified(pairs, lines, threshold, scratch), "repeats")
    may_precede = (
        "a.signature = b.signature AND a.line != b.line AND b.turn <= a.turn + 1"
    )
    passes_filters = f"{_passes_length_and_position_filters('a.shape', 'b.shape', threshold)} AND ({_passes_bitmap_filter(threshold)}) IS NOT FALSE"
    join_expr = F.expr(f"{may_precede} AND {passes_filters}")
    # An unmatched line is compared with every line sharing a signature. In large groups, prune by bitmap in the join.
    large_groups = entries.filter(f"rank > 0 AND lines > {ROUND_GROWTH_FACTOR}")
    large_groups = large_groups.join(
        _word_sets(lines, large_groups.select("line"), scratch).select(
            "line", "size", "bits"
        ),
        "line",
    )
    entries = entries.filter(f"rank > 0 AND lines BETWEEN 3 AND {ROUND_GROWTH_FACTOR}")
    entries = entries.unionByName(
        scratch.store(large_groups, "crowded"), allowMissingColumns=True
    )
    start_rank = 1
    max_rank = entries.agg(F.max("rank")).first()[0] or 0
    while start_rank <= max_rank:
        probes = entries.filter(f"lines > {start_rank}").join(
            broadcast_if_small(duplicates), "line", "left_anti"
        )
        targets = entries.filter(
            f"rank >= {start_rank} AND rank < {start_rank * ROUND_GROWTH_FACTOR}"
        )
        pairs = select_expressions(
            probes.alias("a").join(targets.alias("b"), join_expr),
            line="a.line",
            other="b.line",
        )
        pairs, num_pairs = scratch.store_counted(pairs.distinct(), "pairs")
        if num_pairs:
            duplicates = duplicates.union(
                scratch.store(_verified(pairs, lines, threshold, scratch), "repeats")
            )
        start_rank *= ROUND_GROWTH_FACTOR
    return duplicates


def _filter_lines(text: str, kept: str) -> str:
    """Return SQL for a struct of ``text`` reduced to its ``kept`` and blank lines, and the ``removed`` line numbers.

    The line array is bound inside the expression. If it were a separate column, a downstream filter would inline it
    into the lambdas, and the text would be split again for every line.
    """
    not_kept = f"array_except(sequence(0, size(lines) - 1), coalesce({kept}, array()))"
    removed = f"filter({not_kept}, at -> btrim(lines[at], {_WHITE_SPACE}) != '')"
    retained = "transform(array_except(sequence(0, size(lines) - 1), removed), at -> lines[at])"
    result = rf"named_struct('text', if(size(removed) = 0, {text}, array_join({retained}, '\n')), 'removed', removed)"
    return let(
        "lines", rf"split(coalesce({text}, ''), '\n')", let("removed", removed, result)
    )


def deduplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    report_as: str | None = "removed_lines",
    keep_empty: bool = True,
) -> DataFrame:
    """Remove duplicate and near-duplicate lines from ``text``, listing their line numbers in the ``report_as`` column.

    Lines are split on ``\\n`` and numbered from 0. Matching is sensitive to case and punctuation, and the threshold is
    inclusive. Blank lines are always retained, null text stays null, and a text may end up empty. If ``keep_empty``
    is false, rows with no remaining words are dropped.

    A null ``doc_id`` sorts first. Rows with the same id and text count as one document and get the same result;
    different texts with the same id are ordered by hash. Other columns pass through unless ``report_as`` replaces one.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    if not 0 < exact_threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    with ScratchDirectory(docs.sparkSession) as scratch:
        lines = scratch.store(_distinct_lines(docs), "lines")
        duplicates = _find_near_duplicate_lines(lines, exact_threshold, scratch)
        unique = lines.join(broadcast_if_small(duplicates), "line", "left_anti").select(
            "place.*"
        )
        kept_lines = store(
            unique.groupBy("doc_id", "edition").agg(
                *aliased_columns(kept="collect_list(line_no)")
            ),
            "kept_lines",
        )
    same_document = F.expr("row.doc_id <=> doc_id AND xxhash64(row.text) = edition")
    df = docs.selectExpr("struct(*) AS row")
    df = df.join(
        broadcast_if_small(kept_lines), same_document, "left" if keep_empty else "inner"
    )
    df = with_columns(df, cut=_filter_lines("row.text", "kept"))
    columns = {
        name: F.col("cut.text") if name.lower() == "text" else F.col("row")[name]
        for name in docs.columns
    }
    if report_as:
        columns[report_as] = F.col("cut.removed")
    return df.select(*(column.alias(name) for name, column in columns.items()))
