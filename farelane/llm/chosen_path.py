"""A Jaccard self-join of documents on word shingles, by the chosen-path method (Christiani, Pagh and Sivertsen, 2018).

1. Exact duplicates are collapsed into one *text*, and each text is sketched as 128 MinHash tokens.
2. Each run starts with all texts in one bucket. A bucket samples a few token positions and, for each, partitions
   its texts by the token at that position. Large buckets are split recursively. Enough runs execute in parallel
   for a pair at the threshold to collide in some bucket with the target probability.
3. In a small bucket, all pairs are compared by sketch. A bucket that is still large at the maximum depth holds
   near-duplicates or texts that share a long passage; all its pairs are candidates, but they are not enumerated.
4. Candidates are grouped by their minimum neighbour id, groups are split into tiles, and tiles are compared exactly
   with a matrix product. This rules out false positives and spreads large near-duplicate clusters across tasks.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.sql import (
    with_columns,
    literal,
    aliased_columns,
    select_expressions,
)
from farelane.llm import shingles
from farelane.llm.components import connected_components
from farelane.llm.scratch import ScratchDirectory, store
from farelane.llm.shingles import SKETCH_TOKENS, TOKEN_BYTES
from farelane.llm.text import WORD_PATTERN, ascending_sequence
from farelane.runtime import union_all

MAX_RUNS = 1000


def _binomial_pmf(n: int, p: float) -> list[float]:
    return [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]


def _quantile(pmf: list[float], q: float) -> int:
    return sum(cumulative < q for cumulative in itertools.accumulate(pmf[:-1]))


@dataclass(frozen=True)
class ChosenPathSettings:
    """Settings for linking documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``recall`` is the probability of finding a pair exactly at the threshold; it is higher for more similar pairs.
    The other settings tune performance: buckets of up to ``small_bucket`` texts are not split further, ``depth`` is
    the maximum recursion depth, and a tile holds about ``tile_texts`` texts or ``tile_shingles`` shingles.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 16
    depth: int = 4
    tile_texts: int = 512
    tile_shingles: int = 2**18
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.1 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be from 0.1 to 1, and recall between 0 and 1"
            )
        if (
            min(
                self.width,
                self.small_bucket,
                self.depth,
                self.tile_texts,
                self.tile_shingles,
            )
            < 1
        ):
            raise ValueError(
                "width, depth and the sizes of buckets and tiles must be positive"
            )

    @property
    def sampling_rate(self) -> float:
        """Per-position sampling probability, set so a pair at the threshold shares one sampled token on average."""
        return 1 / (self.threshold * SKETCH_TOKENS)

    @property
    def max_differing_bits(self) -> int:
        """Sketch Hamming distance cutoff, set for a false negative rate of ``(1 - recall) / 100`` at the threshold."""
        return _quantile(
            _binomial_pmf(SKETCH_TOKENS, (1 - self.threshold) / 2),
            1 - (1 - self.recall) / 100,
        )

    def recall_after(self, runs: int) -> float:
        """Return the probability that a pair at the threshold shares a full path in some run and passes the sketch filter."""
        false_negative_rate = (1 - self.recall) / 100
        for n_shared, prob in enumerate(_binomial_pmf(SKETCH_TOKENS, self.threshold)):
            survival_prob = 1.0
            for _ in range(self.depth - 1):
                survival_prob = 1 - (1 - self.sampling_rate * survival_prob) ** n_shared
            false_negative_rate += (
                prob * (1 - n_shared / SKETCH_TOKENS * survival_prob) ** runs
            )
        return 1 - false_negative_rate

    @property
    def runs(self) -> int:
        """The minimum number of runs needed to reach ``recall``."""
        for runs in range(1, MAX_RUNS):
            if self.recall_after(runs) >= self.recall:
                return runs
        raise ValueError(f"a recall of {self.recall} needs more than {MAX_RUNS} runs")


def _split_buckets(
    texts: DataFrame, level: int, settings: ChosenPathSettings
) -> DataFrame:
    """Assign each text to the sub-buckets of its ``buckets``. At level 0, each run splits on one run-specific position."""
    if level == 0:
        rows = with_columns(texts, run=f"explode(sequence(0, {settings.runs - 1}))")
        seed = settings.seed
        rows = with_columns(
            rows,
            parent=f"xxhash64({seed}, run)",
            at=f"pmod(run + {seed}, {SKETCH_TOKENS})",
        )
    else:
        pmf = _binomial_pmf(SKETCH_TOKENS, settings.sampling_rate)
        cdf = itertools.accumulate(pmf[: _quantile(pmf, 1 - 1e-9)])
        rows = with_columns(texts, parent="explode(buckets)")
        rows = with_columns(rows, luck=f"shiftrightunsigned(parent, 24) / {2**40}")
        rows = with_columns(
            rows,
            sampled=" + ".join(
                f"int(luck >= {literal(cumulative)})" for cumulative in cdf
            ),
        )
        rows = with_columns(rows, pick=f"explode({ascending_sequence(1, 'sampled')})")
        # The sketch length is a power of two, so an odd stride yields distinct positions.
        rows = with_columns(
            rows,
            at=f"((parent & 255) + pick * ((shiftright(parent, 8) & 255) | 1)) % {SKETCH_TOKENS}",
        )
    token = f"substring(tokens, at * {TOKEN_BYTES} + 1, {TOKEN_BYTES})"
    return select_expressions(
        rows,
        bucket=f"xxhash64(parent, at, {token})",
        id="id",
        low_bits="low_bits",
        high_bits="high_bits",
    )


def _split_buckets_recursively(
    texts: DataFrame, settings: ChosenPathSettings, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return the members of all small buckets and of those still large at maximum depth, dropping singleton buckets."""
    small_by_level = []
    is_large = f"members > {settings.small_bucket}"
    for level in range(settings.depth):
        assignments = _split_buckets(texts, level, settings)
        bucket_sizes = (
            assignments.groupBy("bucket")
            .agg(*aliased_columns(members="count(*)"))
            .filter("members > 1")
        )
        members = assignments.join(scratch.store(bucket_sizes, "sizes"), "bucket")
        members, n_large_members = scratch.store_counted(members, "placed", is_large)
        small_by_level.append(members.filter(f"NOT {is_large}"))
        large_buckets = members.filter(is_large)
        if not n_large_members or level == settings.depth - 1:
            break
        buckets_to_split = large_buckets.groupBy("id").agg(
            *aliased_columns(buckets="collect_list(bucket)")
        )
        texts = scratch.store(
            texts.drop("buckets").join(buckets_to_split, "id"), "walking"
        )
    return union_all(small_by_level), large_buckets.select("bucket", "id")


def _find_candidate_pairs(
    small_buckets: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Return the pairs in small buckets whose one-bit sketches are within the Hamming distance cutoff."""
    buckets = small_buckets.groupBy("bucket").agg(
        *aliased_columns(
            texts="sort_array(collect_list(struct(id, low_bits, high_bits)))"
        )
    )
    hamming_distance = (
        "bit_count(a.low_bits ^ b.low_bits) + bit_count(a.high_bits ^ b.high_bits)"
    )
    matches = f"filter(texts, b -> a.id < b.id AND {hamming_distance} <= {settings.max_differing_bits})"
    pairs = f"flatten(transform(texts, a -> transform({matches}, b -> struct(a.id AS low, b.id AS high))))"
    return buckets.select("texts").distinct().selectExpr(f"inline({pairs})").distinct()


def _prune_large_buckets(
    large_buckets: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Drop large-bucket members that cannot reach the threshold because too many shingles are unique to them.

    This filter is exact. It removes texts that collided only because of a shared passage.
    """
    member_shingles = shingle_sets.join(large_buckets, "id", "left_semi").selectExpr(
        "id", "size", "explode(shingles) AS shingle"
    )
    unshared_shingles = (
        member_shingles.groupBy("shingle")
        .agg(*aliased_columns(texts="count(*)", id="min(id)", size="min(size)"))
        .filter("texts = 1")
    )
    below_threshold = (
        unshared_shingles.groupBy("id", "size")
        .count()
        .filter(f"(size - count) / size < {literal(threshold)}")
    )
    return large_buckets.join(below_threshold, "id", "left_anti")


def _group_candidates(
    members: DataFrame, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return each candidate's ``group`` (the minimum id across its buckets) and the group pairs that share a bucket,
    with ``first`` <= ``second``. Each candidate pair belongs to exactly one group pair.
    """
    bucket_min_ids = scratch.store(
        members.groupBy("bucket").agg(*aliased_columns(smallest="min(id)")), "smallest"
    )
    groups = scratch.store(
        members.join(bucket_min_ids, "bucket")
        .groupBy("id")
        .agg(*aliased_columns(group="min(smallest)")),
        "groups",
    )
    bucket_groups = scratch.store(
        members.join(groups, "id").select("bucket", "group").distinct(), "present"
    )
    group_pairs = bucket_groups.withColumnRenamed("group", "first").join(
        bucket_groups.withColumnRenamed("group", "second"), "bucket"
    )
    return (
        groups,
        group_pairs.filter("first <= second").select("first", "second").distinct(),
    )


def _build_tile_pairs(
    members: DataFrame,
    shingle_sets: DataFrame,
    settings: ChosenPathSettings,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the tile pairs to compare as ``left`` and ``right`` text arrays. ``right`` is null for a self-comparison."""
    groups, group_pairs = _group_candidates(members, scratch)
    tile_count_expr = f"int(ceil(greatest(count(*) / {settings.tile_texts}, sum(size) / {settings.tile_shingles})))"
    tile_counts = scratch.store(
        groups.join(shingle_sets, "id")
        .groupBy("group")
        .agg(*aliased_columns(tiles=tile_count_expr)),
        "cuts",
    )
    tile_assignments = select_expressions(
        groups.join(tile_counts, "group"),
        id="id",
        group="group",
        tile="int(pmod(xxhash64(id), tiles))",
    )
    tile_members = tile_assignments.join(shingle_sets, "id")
    tiles = tile_members.groupBy("group", "tile").agg(
        *aliased_columns(texts="collect_list(struct(id, copies, shingles))")
    )
    tiles = scratch.store(tiles, "tiles", rows_per_group=64)
    pairs = group_pairs
    for side in ("first", "second"):
        pairs = pairs.join(
            select_expressions(tile_counts, **{side: "group"}, tiles="tiles"), side
        )
        pairs = with_columns(
            pairs, **{f"{side}_tile": "explode(sequence(0, tiles - 1))"}
        ).drop("tiles")
    pairs = pairs.filter("first < second OR first_tile <= second_tile")
    pairs = pairs.join(
        select_expressions(tiles, first="group", first_tile="tile", left="texts"),
        ["first", "first_tile"],
    )
    pairs = pairs.join(
        select_expressions(tiles, second="group", second_tile="tile", right="texts"),
        ["second", "second_tile"],
    )
    return select_expressions(
        pairs,
        left="left",
        right="if(first = second AND first_tile = second_tile, NULL, right)",
    )


def _search_candidates(
    docs: DataFrame, settings: ChosenPathSettings, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's ``digest``, each digest's minimum ``id`` and ``copies`` count, and the tile pairs to compare."""
    width = settings.width
    rows = select_expressions(docs, doc_id="bigint(doc_id)", text="string(text)")
    rows = rows.filter(f"doc_id IS NOT NULL AND text RLIKE {literal(WORD_PATTERN)}")
    sketches = rows.mapInArrow(
        lambda batches: shingles.sketch_texts(batches, width), shingles.SKETCH_SCHEMA
    )
    sketches = scratch.store(sketches, "sketches")
    digests = scratch.store(
        sketches.groupBy("doc_id").agg(*aliased_columns(digest="min(digest)")),
        "digests",
    )
    canonical_docs = digests.groupBy("digest").agg(
        *aliased_columns(doc_id="min(doc_id)", copies="count(*)")
    )
    texts = canonical_docs.join(sketches, ["doc_id", "digest"]).dropDuplicates(
        ["doc_id", "digest"]
    )
    texts = scratch.store(texts.withColumnRenamed("doc_id", "id"), "texts")

    small_buckets, large_buckets = _split_buckets_recursively(
        texts.drop("digest", "copies"), settings, scratch
    )
    pair_buckets = select_expressions(
        _find_candidate_pairs(small_buckets, settings),
        bucket="xxhash64(low, high)",
        id="explode(array(low, high))",
    )
    pair_buckets = scratch.store(pair_buckets, "paired")
    candidates = select_expressions(
        texts.join(pair_buckets.union(large_buckets), "id", "left_semi"),
        doc_id="id",
        digest="digest",
        copies="copies",
    )
    candidates = scratch.store(candidates, "wanted")
    shingle_sets = rows.join(candidates, "doc_id", "left_semi")
    shingle_sets = shingle_sets.mapInArrow(
        lambda batches: shingles.shingle_sets(batches, width), shingles.SET_SCHEMA
    )
    shingle_sets = shingle_sets.join(candidates, ["doc_id", "digest"]).dropDuplicates(
        ["doc_id", "digest"]
    )
    shingle_sets = scratch.store(
        shingle_sets.selectExpr(
            "doc_id AS id", "copies", "size(shingles) AS size", "shingles"
        ),
        "sets",
    )

    members = scratch.store(
        pair_buckets.unionByName(
            _prune_large_buckets(large_buckets, shingle_sets, settings.threshold)
        ),
        "members",
    )
    return (
        digests,
        texts.select("digest", "id", "copies"),
        _build_tile_pairs(members, shingle_sets, settings, scratch),
    )


def similarity_classes(
    docs: DataFrame, settings: ChosenPathSettings = ChosenPathSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning ``class_id``, ``text_id`` and ``n_links`` for each ``(doc_id, text)`` row.

    ``n_links`` is the number of other similar documents, including exact duplicates. ``class_id`` is the minimum id
    in the document's connected component, and ``text_id`` is the minimum id with an identical word sequence.

    Matching is case-sensitive, and a text shorter than the shingle width counts as one shingle. A row with a null id,
    null text or no words forms a singleton cluster. Rows that share an id are treated as one document, represented
    by one of their texts. Other columns are ignored.
    """
    threshold = settings.threshold
    with ScratchDirectory(docs.sparkSession) as scratch:
        digests, texts, tile_pairs = _search_candidates(docs, settings, scratch)
        link_counts = tile_pairs.mapInArrow(
            lambda batches: shingles.aggregate_similar_pairs(batches, threshold),
            shingles.LINK_COUNT_SCHEMA,
        )
        link_counts = scratch.store(link_counts, "tallies")
        roots = connected_components(
            select_expressions(
                link_counts.filter("least < id"), high="id", low="least"
            ),
            scratch,
        )
        texts = texts.join(
            link_counts.groupBy("id").agg(*aliased_columns(links="sum(links)")),
            "id",
            "left",
        )
        texts = scratch.store(
            texts.join(select_expressions(roots, id="node", root="root"), "id", "left"),
            "linked",
        )
        classes = select_expressions(
            select_expressions(docs, doc_id="bigint(doc_id)").join(
                digests.join(texts, "digest"), "doc_id", "left"
            ),
            doc_id="doc_id",
            class_id="coalesce(root, id, doc_id)",
            n_links="coalesce(copies - 1, 0) + coalesce(links, 0)",
            text_id="coalesce(id, doc_id)",
        )
        return store(classes, "similarity_classes")


def similar_pairs(
    docs: DataFrame, settings: ChosenPathSettings = ChosenPathSettings()
) -> DataFrame:
    """Return similar pairs of distinct texts: their ``text_id`` values as ``low`` and ``high``, and their ``jaccard``.

    A cluster of n near-duplicates yields about n^2 / 2 pairs. ``similarity_classes`` counts them without emitting them.
    """
    threshold = settings.threshold
    with ScratchDirectory(docs.sparkSession) as scratch:
        *_, tile_pairs = _search_candidates(docs, settings, scratch)
        pairs = tile_pairs.mapInArrow(
            lambda batches: shingles.find_similar_pairs(batches, threshold),
            shingles.PAIR_SCHEMA,
        )
        return store(pairs, "similar_pairs")


def remove_near_duplicates(
    docs: DataFrame, settings: ChosenPathSettings = ChosenPathSettings()
) -> DataFrame:
    """Keep only the document with the minimum id in each near-duplicate cluster, leaving its rows unchanged."""
    duplicates = similarity_classes(docs, settings).filter("class_id != doc_id")
    deduplicated = docs.alias("doc").join(
        duplicates.alias("later"), F.expr("doc.doc_id = later.doc_id"), "left_anti"
    )
    return deduplicated.toDF(*docs.columns)
