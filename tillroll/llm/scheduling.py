"""Exact priority scheduling: assign each slot to the highest-priority released job without a single-task scan.

This is equivalent to processing jobs in priority order and giving each the first free slot at or after its
release. The set of slots occupied by the top-priority jobs is independent of their order and can be computed
from prefix sums. Slots are therefore partitioned recursively until each group is small enough to schedule locally.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    arrays_zip,
    call_function,
    col,
    collect_list,
    desc,
    greatest,
    inline,
    least,
    lit,
    nvl,
    sort_array,
    struct,
    when,
)

from tillroll.llm.columns import let
from tillroll.operators.ranking import SortOrder, with_rank
from tillroll.operators.skew import get_shuffle_partitions
from tillroll.sources.scratch import materialize

# Subgroups per group in each pass, and jobs per final group. Neither affects the resulting schedule.
_PARTS = 16
_GROUP_SIZE = 1024


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend.cast("bigint"), lit(divisor).cast("bigint"))


def _occupied_slots(jobs: DataFrame, width: int) -> DataFrame:
    """Return each occupied ``slot``, indexed by ``turn``, and the turn at which each ``priority`` becomes ``ready``.

    Scheduling jobs in release order occupies the same slots as scheduling them by priority.
    """
    turn = col("rank_no") - 1
    queue = with_rank(
        jobs.select("priority", "release"), ["release", "priority"]
    ).withColumns(
        {
            "turn": turn,
            "slice": integer_divide(turn, width),
            "gap": col("release") - turn,
        }
    )
    preceding_slices = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_max_gaps = queue.groupBy("slice").agg(F.max("gap").alias("gap"))
    prior_max_gaps = slice_max_gaps.select(
        "slice", F.max("gap").over(preceding_slices).alias("carried")
    )
    running_max_gaps = queue.withColumn(
        "gap", F.max("gap").over(Window.partitionBy("slice").orderBy("turn"))
    )
    idle_slots = greatest("gap", "carried")
    return running_max_gaps.join(prior_max_gaps, "slice").select(
        "priority",
        (col("release") - idle_slots).alias("ready"),
        "turn",
        (col("turn") + idle_slots).alias("slot"),
    )


def _split_slots_among_subgroups(
    queue: DataFrame, slots: DataFrame, subgroup_size: int, width: int
) -> DataFrame:
    """Partition the ``slots`` of each ``group`` among subgroups of ``subgroup_size`` jobs, which become the new groups.

    A slot goes to a subgroup after a split point when the balance of those before it (released jobs minus elapsed
    slots) reaches a new minimum. Each slice of ``width`` turns is summed independently, then combined with the
    minimum of the preceding slices.
    """
    subgroup = integer_divide(col("priority"), subgroup_size)
    splits = range(1, _PARTS)
    slice_keys = ["group", "slice"]
    release_events = queue.groupBy(
        integer_divide(subgroup, _PARTS).alias("group"),
        col("ready").alias("turn"),
        (subgroup % _PARTS).alias("part"),
    ).count()
    slot_events = slots.withColumns({"part": lit(-1), "count": lit(-1)})
    events = release_events.unionByName(
        slot_events, allowMissingColumns=True
    ).withColumn("slice", integer_divide(col("turn"), width))

    slice_window = Window.partitionBy(*slice_keys).orderBy("turn", desc("part"))
    running_window, preceding_rows = (
        slice_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    deltas = {
        split: when(col("part") < split, col("count")).otherwise(0) for split in splits
    }
    balances = events.withColumns(
        {
            f"balance{split}": F.sum(deltas[split]).over(running_window)
            for split in splits
        }
    )
    slice_totals = balances.groupBy(*slice_keys).agg(
        *(F.sum(deltas[split]).alias(f"total{split}") for split in splits),
        *(F.min(f"balance{split}").alias(f"low{split}") for split in splits),
    )
    preceding_slices = (
        Window.partitionBy("group")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_balances = slice_totals.withColumns(
        {
            f"start{split}": nvl(F.sum(f"total{split}").over(preceding_slices), lit(0))
            for split in splits
        }
    )

    def get_prior_min(split: int) -> Column:
        start = col(f"start{split}")
        return (
            least(F.min(start + col(f"low{split}")).over(preceding_slices), lit(0))
            - start
        ).alias(f"carried{split}")

    running_mins = balances.withColumns(
        {
            f"low{split}": F.min(f"balance{split}").over(preceding_rows)
            for split in splits
        }
    )
    slot_balances = running_mins.filter("slot IS NOT NULL").join(
        start_balances.select(*slice_keys, *map(get_prior_min, splits)), slice_keys
    )
    subgroup_index = sum(
        (col(f"balance{split}") < least(f"low{split}", f"carried{split}")).cast("int")
        for split in splits
    )
    return slot_balances.select(
        (col("group") * _PARTS + subgroup_index).alias("group"), "turn", "slot"
    )


def _assign_first_free_slots(releases: Column, slots: Column) -> Column:
    """Assign each release, in order, the first free slot at or after it. ``slots`` must be sorted ascending."""

    def reserve_slot(state: Column, slot: Column) -> Column:
        free = array_remove(state["free"], slot)
        taken = array_append(state["taken"], slot)
        return struct(free.alias("free"), taken.alias("taken"))

    def assign_slot(state: Column, release: Column) -> Column:
        return let(
            F.filter(state["free"], lambda slot: slot >= release)[0],
            lambda slot: reserve_slot(state, slot),
        )

    initial_state = struct(slots, array()).cast(
        "struct<free: array<bigint>, taken: array<bigint>>"
    )
    return aggregate(releases, initial_state, assign_slot)["taken"]


def assign_slots(jobs: DataFrame, priority_order: SortOrder) -> DataFrame:
    """Add a zero-based ``slot``, giving each slot to the top-priority pending job whose ``release`` has been reached.

    ``priority_order`` must order the jobs without ties. A slot with no eligible job stays empty.
    """
    columns = jobs.columns
    num_partitions = get_shuffle_partitions(jobs)
    jobs = materialize(
        with_rank(jobs, priority_order).select(
            (col("rank_no") - 1).alias("priority"), *columns
        ),
        "jobs",
    )
    num_jobs = jobs.count()
    width = max(_GROUP_SIZE, math.ceil(num_jobs / num_partitions))
    queue = materialize(_occupied_slots(jobs, width), "busy-slots")
    slots = queue.select(lit(0).cast("bigint").alias("group"), "turn", "slot")
    group_size = _GROUP_SIZE
    while group_size < num_jobs:
        group_size *= _PARTS
    while group_size > _GROUP_SIZE:
        group_size //= _PARTS
        slots = materialize(
            _split_slots_among_subgroups(queue, slots, group_size, width), "dealt-slots"
        )

    def collect_sorted(df: DataFrame, value: Column, alias: str) -> DataFrame:
        return (
            df.repartition(num_partitions, "group")
            .groupBy("group")
            .agg(sort_array(collect_list(value)).alias(alias))
        )

    grouped_jobs = jobs.withColumn(
        "group", integer_divide(col("priority"), _GROUP_SIZE)
    )
    groups = collect_sorted(grouped_jobs, struct("priority", *columns), "job").join(
        collect_sorted(slots, col("slot"), "free"), "group"
    )
    assigned_slots = _assign_first_free_slots(col("job.release"), col("free")).alias(
        "slot"
    )
    return (
        groups.select(inline(arrays_zip("job", assigned_slots)))
        .select("job.*", "slot")
        .drop("priority")
    )
