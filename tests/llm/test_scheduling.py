import heapq
import itertools
import random

from tests.support import create_df
from tillroll.llm.scheduling import assign_slots


def reference_slots(release_times: list[int]) -> dict[int, int]:
    unreleased = sorted(zip(release_times, itertools.count()), reverse=True)
    ready_queue = []
    slots = {}
    now = 0
    while unreleased or ready_queue:
        now = now if ready_queue else max(now, unreleased[-1][0])
        while unreleased and unreleased[-1][0] <= now:
            heapq.heappush(ready_queue, unreleased.pop()[1])
        slots[heapq.heappop(ready_queue)] = now
        now += 1
    return slots


def test_slots_go_to_highest_priority_ready_job_with_bursty_arrivals(spark):
    rng = random.Random(1)
    release_times = [rng.randrange(22_000) for _ in range(16_000)] + [
        0,
        9_000,
        10**12,
    ] * 1_500
    rng.shuffle(release_times)
    jobs = create_df(spark, enumerate(release_times), "no bigint, release bigint")
    assert dict(
        assign_slots(jobs, ["no"]).select("no", "slot").collect()
    ) == reference_slots(release_times)
