"""Mix data sources by target weights that vary during training, using only built-in DataFrame functions.

*Progress* runs from 0 at the start of training to 1 at its end. A *schedule* defines each source's sampling rate,
in words per unit of progress, as a piecewise linear function. Its integral is the source's cumulative demand.
A source's documents are put in a seeded random order for each epoch, and each is positioned at the progress where
the demand reaches its midpoint word offset. Sorting by position interleaves the sources according to the schedule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.sql import (
    array_of,
    with_columns,
    literal,
    aliased_columns,
    select_expressions,
)
from farelane.llm.scratch import ScratchDirectory, store
from farelane.llm.text import word_count
from farelane.operators.joins import join_lookup

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def measure(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` (word count, 0 for null text)."""
    return store(
        select_expressions(
            docs, doc_id="doc_id", source="string(source)", size=word_count("text")
        ),
        "sizes",
    )


def assign_weights_round_robin(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Compute each ``source_size`` and assign a ``weight`` round-robin, ordering sources by code point, nulls last."""
    sources = sizes.groupBy("source").agg(*aliased_columns(source_size="sum(size)"))
    weight_index = (
        f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(weights)}"
    )
    return with_columns(
        sources, weight=f"{array_of(map(float, weights))}[{weight_index}]"
    )


def allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count: its weighted share of ``budget`` times the total word count.

    Targets are capped at ``max_epochs`` times the source size. The excess is redistributed to the other sources,
    and is dropped only when all are capped. A source with a null or non-positive weight gets a target of 0.
    """
    capacity = f"source_size * {literal(float(max_epochs))}"
    sources = with_columns(
        sources,
        weight="greatest(double(weight), 0)",
        _full=f"if(weight > 0, {capacity}, 0)",
    )
    # Water-filling: order sources by when they reach their cap. For each, assume all earlier ones are capped and the
    # rest share the remaining budget. No candidate level (words per unit of weight) exceeds the true one, so use max.
    allocated_words = f"coalesce(sum(_full) OVER (ORDER BY try_divide(_full, weight), source {_PRECEDING_ROWS_FRAME}), 0)"
    remaining_weight = f"sum(weight) OVER (ORDER BY try_divide(_full, weight) DESC, source DESC {_CUMULATIVE_FRAME})"
    remaining_budget = (
        f"{literal(float(budget))} * sum(source_size) OVER () - {allocated_words}"
    )
    sources = with_columns(
        sources, _level=f"try_divide({remaining_budget}, {remaining_weight})"
    )
    return with_columns(
        sources, target="least(_full, weight * max(_level) OVER ())"
    ).drop("_full", "_level")


def ramp_schedule(targets: DataFrame, tilt: float = 0.5) -> DataFrame:
    """Build a schedule that meets each ``target`` while shifting from low-weight to high-weight sources.

    Rates change linearly, deviate from their mean by at most ``tilt`` times that mean, and have a constant sum.
    A tilt of 0 gives a constant mix; a negative tilt starts with the high-weight sources.
    """
    if not -1 <= tilt <= 1:
        raise ValueError(f"tilt must be from -1 to 1, not {tilt}")
    deviations = with_columns(
        targets,
        lean="round(weight - try_divide(sum(weight * target) OVER (), sum(target) OVER ()), 9)",
    )
    slope = f"{literal(float(tilt))} * coalesce(try_divide(lean, max(if(target > 0, abs(lean), 0)) OVER ()), 0)"
    points = with_columns(
        with_columns(deviations, slope=slope), progress="explode(array(0D, 1D))"
    )
    return select_expressions(
        points,
        source="source",
        progress="progress",
        rate="target * (1 + slope * (2 * progress - 1))",
    )


def _cumulative_demand(schedule: DataFrame) -> DataFrame:
    """Return each source's total ``demand`` and sorted linear segments, with the cumulative demand before each."""
    points = schedule.filter("progress IS NOT NULL").groupBy(
        *aliased_columns(source="string(source)", start="double(progress)")
    )
    points = points.agg(*aliased_columns(rate="greatest(double(avg(rate)), 0)"))
    window_spec = "PARTITION BY source ORDER BY start"
    delta_template = "lead({0}) OVER (" + window_spec + ") - {0}"
    segments = with_columns(
        points, span=delta_template.format("start"), rise=delta_template.format("rate")
    )
    segments = with_columns(
        segments, words="span * (rate + rise / 2)", slope="rise / span"
    ).filter("words > 0")
    segments = with_columns(
        segments,
        before=f"coalesce(sum(words) OVER ({window_spec} {_PRECEDING_ROWS_FRAME}), 0)",
    )
    return segments.groupBy("source").agg(
        *aliased_columns(
            demand="max(before + words)",
            segments="sort_array(collect_list(struct(start, rate, slope, before)))",
        )
    )


def _assign_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return one row per document and epoch, with its word offset within the source as ``ahead``.

    A source's n documents are split into about sqrt(n) buckets by seeded hash range. Running totals are computed
    across buckets and then within each, so window partitions stay near sqrt(n) rows even for the largest source.
    """
    candidates = join_lookup(
        doc_sizes,
        sources.select("source", "epochs", "stretches"),
        ["source"],
        "inner",
        nulls_match=True,
    )
    candidates = with_columns(candidates, epoch="explode(sequence(0, epochs - 1))")
    candidates = with_columns(
        candidates,
        ticket=f"shiftrightunsigned(xxhash64({int(seed)}, epoch, doc_id), 32)",
    )
    candidates = with_columns(
        candidates, stretch="epoch * stretches + shiftright(ticket * stretches, 32)"
    )
    buckets = candidates.groupBy("source", "stretch").agg(
        *aliased_columns(words="sum(size)")
    )
    bucket_offset = f"coalesce(sum(words) OVER (PARTITION BY source ORDER BY stretch {_PRECEDING_ROWS_FRAME}), 0)"
    buckets = scratch.store(
        select_expressions(
            buckets, of="source", number="stretch", earlier=bucket_offset
        ),
        "stretches",
    )
    local_offset = f"coalesce(sum(size) OVER (PARTITION BY source, stretch ORDER BY ticket, doc_id {_PRECEDING_ROWS_FRAME}), 0)"
    offsets = with_columns(candidates, ahead=local_offset).join(
        buckets, F.expr("source <=> of AND stretch = number")
    )
    return select_expressions(
        offsets,
        doc_id="doc_id",
        source="source",
        epoch="epoch",
        size="size",
        ahead="earlier + ahead",
    )


def sample_documents(sizes: DataFrame, schedule: DataFrame, seed: int = 0) -> DataFrame:
    """Return one row per sample: ``doc_id``, ``source``, ``epoch``, ``size`` and ``position`` (training progress).

    ``sizes`` comes from ``measure``, and ``schedule`` has ``source``, ``progress`` and ``rate``. Documents are never
    split, so a source's sampled word count is within half a document of its demand. Sampling is without replacement
    within each epoch. The result depends on the seed but not on the partitioning.

    A null source is treated as its own source. Documents without words and sources missing from the schedule are
    never sampled. Rows with the same ``doc_id`` and ``source``, including nulls, are sampled as one document.
    """
    with ScratchDirectory(sizes.sparkSession) as scratch:
        doc_sizes = (
            sizes.filter("size > 0")
            .groupBy("doc_id", "source")
            .agg(*aliased_columns(size="sum(size)"))
        )
        doc_sizes = scratch.store(doc_sizes, "units")
        source_stats = doc_sizes.groupBy(*aliased_columns(of="source")).agg(
            *aliased_columns(words="sum(size)", stretches="ceil(sqrt(count(*)))")
        )
        sources = with_columns(
            _cumulative_demand(schedule).join(source_stats, F.expr("source <=> of")),
            epochs="int(ceil(demand / words))",
        )
        sources = scratch.store(sources, "sources")
        candidates = _assign_word_offsets(doc_sizes, sources, seed, scratch)
        candidates = join_lookup(
            candidates,
            sources.select("source", "demand", "segments"),
            ["source"],
            nulls_match=True,
        )
        samples = with_columns(candidates, middle="ahead + size / 2").filter(
            "middle < demand"
        )
        samples = with_columns(
            samples,
            at="element_at(filter(segments, segment -> segment.before <= middle), -1)",
        )
        # Solve rate * x + slope * x^2 / 2 = word_offset, using the form that is also valid for a slope of 0.
        word_offset = "(middle - at.before)"
        elapsed = f"try_divide(2 * {word_offset}, at.rate + sqrt(greatest(at.rate * at.rate + 2 * at.slope * {word_offset}, 0)))"
        positioned = with_columns(
            samples, position=f"at.start + coalesce({elapsed}, 0)"
        )
        return store(
            positioned.select("doc_id", "source", "epoch", "size", "position"), "draws"
        )


def order_by_curriculum(docs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` unchanged, once per sample, globally sorted by position, source and document ID."""
    keyed_docs = docs.selectExpr(
        "doc_id AS id", "string(source) AS of", "struct(*) AS row"
    )
    sampled_docs = samples.join(keyed_docs, F.expr("doc_id <=> id AND source <=> of"))
    return sampled_docs.orderBy("position", "source", "doc_id").select("row.*")
