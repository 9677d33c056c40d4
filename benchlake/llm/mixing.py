"""Mix sources to target weights using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

Each source's documents are shuffled and split into blocks, and the mixture is a sequence of slots holding one block
each. For a source with share w, block j (zero-based) is released at slot floor(j / w) and due before slot
ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline. As a result, every source is
less than one block away from its target share after any number of slots.

With integer weights, the schedule repeats with a period equal to their sum. One period is therefore computed from the
weights alone, and documents are assigned to slots in parallel. A period can be as long as the corpus, so tasks compute
it in segments. Each segment starts from the exact state a sequential pass would reach, so segment boundaries do not
affect the schedule.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    greatest,
    lead,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from benchlake.operators.frames import create_literal_df
from benchlake.operators.joins import null_safe_join
from benchlake.operators.ordered import with_running_sums
from benchlake.session import get_shuffle_partitions, stage

BLOCK_DOCUMENTS = 8

# Limits the size of the weights table, which is broadcast.
MAX_SOURCES = 1 << 20

# Slots per segment. Initializing a segment takes one step per source, so segments have at least one slot per source.
_SEGMENT_SLOTS = 1 << 16

# Each source is shuffled in 2**_RANGE_BITS independent hash ranges.
_RANGE_BITS = 10

_PLACEMENT_COLUMNS = ("block", "offset", "release", "deadline", "slot", "kept")


@dataclass(frozen=True)
class Mixture:
    """Integer weights by source, and the number of slots to fill.

    If `slots` is None, the mixture ends when any source is exhausted. The schedule's row count equals the sum of the
    weights, so use the smallest weights that express the desired ratios.
    """

    weights: Mapping[str | None, int]
    slots: int | None = None


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def earliest_deadline_first(
    weights: Sequence[int], served: Sequence[int] | None = None
) -> Iterator[tuple[int, int]]:
    """Yield (source, block) for each slot of one period, resuming from the per-source counts in `served` if given.

    Deadline ties go to the source with the lower index.
    """
    period, served = sum(weights), served or [0] * len(weights)
    pending = sorted(
        (block * period // weights[source], source, block)
        for source, block in enumerate(served)
    )
    released = []
    for slot in range(sum(served), period):
        while pending and pending[0][0] <= slot:
            _, source, block = heapq.heappop(pending)
            heapq.heappush(
                released,
                (_ceil_div((block + 1) * period, weights[source]), source, block),
            )
        _, source, block = heapq.heappop(released)
        heapq.heappush(
            pending, ((block + 1) * period // weights[source], source, block + 1)
        )
        yield source, block


def _find_backlog_minima(
    weights: Sequence[int], start: int, lookback: int
) -> list[tuple[int, int]]:
    """Return (slot, backlog) at `start` and at each new minimum found scanning back over `lookback` slots.

    The backlog is the number of blocks released before a slot but not yet served. Every slot serves one block, so
    the backlog depends only on the weights, not on the scheduling order.
    """
    period = sum(weights)
    scan_start = max(start - lookback, 0)
    releases = Counter(
        block * period // weight
        for weight in weights
        for block in range(
            _ceil_div(scan_start * weight, period), _ceil_div(start * weight, period)
        )
    )
    backlog = sum(_ceil_div(start * weight, period) for weight in weights) - start
    minima = [(start, backlog)]
    for slot in reversed(range(scan_start, start)):
        backlog += 1 - releases[slot]
        if backlog < minima[-1][1]:
            minima.append((slot, backlog))
    return minima


def _count_served_before(
    weights: Sequence[int], start: int, minima: Iterable[tuple[int, int]]
) -> list[int]:
    """Count each source's blocks served before slot `start`, given the backlog minima from slot 0 to `start`.

    All blocks due by `start` have been served. Beyond those, each source has at most one released block. Wherever
    these outnumber the backlog, the ones with the earliest deadlines have been served too.
    """
    period = sum(weights)
    served = [start * weight // period for weight in weights]
    unresolved = [
        (block * period // weight, _ceil_div((block + 1) * period, weight), source)
        for source, (weight, block) in enumerate(zip(weights, served, strict=True))
        if start * weight % period
    ]
    unresolved.sort(reverse=True)
    released = []
    for slot, backlog in sorted(minima):
        while unresolved and unresolved[-1][0] < slot:
            heapq.heappush(released, unresolved.pop()[1:])
        while len(released) > backlog:
            _, source = heapq.heappop(released)
            served[source] += 1
    return served


def build_period_schedule(
    spark: SparkSession, weights: Sequence[int], segment_slots: int = _SEGMENT_SLOTS
) -> DataFrame:
    """Compute one period of the `earliest_deadline_first` schedule as a DataFrame.

    The columns are `number` (source index), `turn` (block index within the period) and `first_slot` (that block's slot).
    """
    segment_size = max(segment_slots, len(weights))
    num_segments = _ceil_div(sum(weights), segment_size)
    num_tasks = max(min(num_segments, get_shuffle_partitions(spark)), 1)

    def find_minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch["id"].to_pylist():
                slots, backlogs = zip(
                    *_find_backlog_minima(
                        weights, segment * segment_size, segment_size
                    ),
                    strict=True,
                )
                yield pa.record_batch(
                    {
                        "segment": [segment] * len(slots),
                        "slot": slots,
                        "backlog": backlogs,
                    }
                )

    def schedule_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, minima in zip(
                batch["segment"].to_pylist(), batch["lows"], strict=True
            ):
                start = segment * segment_size
                schedule = earliest_deadline_first(
                    weights, _count_served_before(weights, start, minima.as_py())
                )
                sources, blocks = zip(*islice(schedule, segment_size), strict=True)
                slots = range(start, start + len(blocks))
                yield pa.record_batch(
                    {"number": sources, "turn": blocks, "first_slot": slots}
                )

    minima = spark.range(0, num_segments, 1, num_tasks).mapInArrow(
        find_minima, "segment bigint, slot bigint, backlog bigint"
    )
    # Propagate each minimum to later segments, until one of them has a minimum with the same backlog.
    replaced_at = lead("segment", default=num_segments).over(
        Window.partitionBy("backlog").orderBy("segment")
    )
    propagated = minima.withColumn("replaced", replaced_at).selectExpr(
        "explode(sequence(segment, replaced - 1)) AS segment",
        "array(slot, backlog) AS low",
    )
    segments = (
        propagated.repartition(num_tasks, "segment")
        .groupBy("segment")
        .agg(collect_list("low").alias("lows"))
    )
    return segments.mapInArrow(
        schedule_segments, "number bigint, turn bigint, first_slot bigint"
    )


def _document_size(size: Column | None) -> Column:
    return greatest(lit(1) if size is None else size, lit(1)).cast("bigint")


def _count_blocks_per_source(
    docs: DataFrame, block_size: int, size: Column | None
) -> DataFrame:
    return docs.groupBy("source").agg(
        ceil(F.sum(_document_size(size)) / block_size).alias("blocks")
    )


def build_capped_mixture(
    docs: DataFrame,
    max_ratio: float = 2.0,
    block_size: int = BLOCK_DOCUMENTS,
    size: Column | None = None,
) -> Mixture:
    """Build a mixture that weights each source by its block count, capped at `max_ratio` times the mean."""
    block_counts = dict(
        _count_blocks_per_source(docs, block_size, size)
        .orderBy("source")
        .take(MAX_SOURCES + 1)
    )
    if len(block_counts) > MAX_SOURCES:
        raise ValueError(f"group the documents into at most {MAX_SOURCES} sources")
    cap = math.ceil(max_ratio * sum(block_counts.values()) / max(len(block_counts), 1))
    weights = {source: min(blocks, cap) for source, blocks in block_counts.items()}
    return Mixture(weights, sum(weights.values()))


def _with_slots(
    blocks: DataFrame, weights: Mapping[str | None, int], schedule: DataFrame
) -> DataFrame:
    """Add release, deadline and slot columns to (source, block) rows. They are null for sources without a weight.

    `schedule` must index the sources in the order of `weights`.
    """
    period = sum(weights.values())
    weight_rows = ((index, *item) for index, item in enumerate(weights.items()))
    weights_df = create_literal_df(
        blocks.sparkSession, weight_rows, "number bigint, source string, weight bigint"
    )
    weighted = null_safe_join(blocks, broadcast(weights_df), ["source"], "left")
    # Give blocks without a weight a `turn` join key too, to avoid skewing them all into one task.
    keyed = weighted.selectExpr("*", "nvl(block % weight, block) AS turn")
    # Use decimals because block * period can overflow 64 bits.
    return keyed.join(schedule, ["number", "turn"], "left").selectExpr(
        *blocks.columns,
        f"block * {period}BD div weight AS release",
        f"((block + 1) * {period}BD + weight - 1) div weight AS deadline",
        f"block div weight * {period} + first_slot AS slot",
    )


def interleave_sources(
    docs: DataFrame,
    mixture: Mixture,
    block_size: int = BLOCK_DOCUMENTS,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each row of `docs` (doc_id, source) a position in the mixture. The training order is (slot, offset).

    A block holds `block_size` documents, or that many units of `size`, such as tokens. Documents are never split and
    belong to the block in which they start; a size that is null or below 1 counts as 1. Adds the per-source `block`,
    the `offset` within it, the block's release, deadline and slot, and `kept` (whether the slot is in the mixture).
    Documents are never repeated, so a source exhausted within `mixture.slots` leaves its remaining slots empty.

    Null is treated as a regular source. Sources without a weight get no slots and are not kept. Every row gets a
    distinct position, regardless of its doc_id. Existing columns with the added names are overwritten, and empty
    input produces empty output.
    """
    if block_size < 1 or min(mixture.weights.values(), default=0) < 0:
        raise ValueError("blocks need a size, and weights must be 0 or more")
    sources = sorted(
        filter(mixture.weights.get, mixture.weights),
        key=lambda name: (name is None, name),
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"group the documents into at most {MAX_SOURCES} sources")
    weights = {source: mixture.weights[source] for source in sources}
    # Stage the schedule so Spark can tell whether it is small enough to broadcast.
    schedule = stage(build_period_schedule(docs.sparkSession, list(weights.values())))
    num_slots = mixture.slots
    if num_slots is None:
        zero_counts = create_literal_df(
            docs.sparkSession,
            ((source, 0) for source in weights),
            "source string, blocks bigint",
        )
        first_missing = (
            _count_blocks_per_source(docs, block_size, size)
            .union(zero_counts)
            .groupBy("source")
            .agg(F.max("blocks").alias("block"))
        )
        num_slots = (
            _with_slots(first_missing, weights, schedule).agg(F.min("slot")).first()[0]
            or 0
        )

    rows = docs.select(
        "source",
        xxhash64(lit(seed), "doc_id").alias("draw"),
        _document_size(size).alias("amount"),
        struct(
            *(
                docs[name]
                for name in docs.columns
                if name.lower() not in _PLACEMENT_COLUMNS
            )
        ).alias("document"),
    )
    hash_range = shiftright("draw", 64 - _RANGE_BITS)
    shuffled = with_running_sums(
        rows, ["source"], ["draw", "amount"], hash_range, reached=col("amount")
    )
    blocks = shuffled.selectExpr(
        "document",
        "source",
        f"(reached - amount) div {block_size} AS block",
        f"(reached - amount) % {block_size} AS offset",
    )
    scheduled = _with_slots(blocks, weights, schedule).withColumn(
        "kept", expr(f"nvl(slot < {num_slots}, false)")
    )
    return scheduled.select("document.*", *_PLACEMENT_COLUMNS)
