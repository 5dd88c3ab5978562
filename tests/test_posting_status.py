"""Live status of postings: the same result for any order and split of the sightings (all invented)."""

import random
from datetime import datetime, timedelta, timezone

from hirelens.streaming.status import run_posting_status
from tests.test_pay import listings

START = datetime(2026, 6, 1, tzinfo=timezone.utc)


def plain_status(sightings, days=30):
    limit, clock, postings = timedelta(days=days), max(t for _, t in sightings), {}
    for job_id in {j for j, _ in sightings} - {"N/A"}:
        seen = sorted(t for j, t in sightings if j == job_id)
        opened = [seen[0], *[b for a, b in zip(seen, seen[1:], strict=False) if b - a > limit]]
        postings[job_id] = ("closed" if clock - seen[-1] > limit else "open", opened[-1], seen[-1], len(seen), len(opened) - 1)
    return postings


def test_late_sightings_stops_and_batches_change_nothing(spark, tmp_path):
    rng = random.Random(2)
    sightings = [(f"j{rng.randrange(8)}", START + timedelta(days=rng.randrange(200))) for _ in range(40)]
    # Two spells 60 days apart that a late row joins, and a row without an id that moves the clock.
    sightings += [("late", START), ("late", START + timedelta(days=60)), ("gone", START + timedelta(days=199)),
                  ("N/A", START + timedelta(days=230)), ("late", START + timedelta(days=30))]
    for name, order in (("in turn", sightings), ("shuffled", rng.sample(sightings, len(sightings)))):
        inbox, out = str(tmp_path / name / "inbox"), str(tmp_path / name / "out")
        for part in (order[:20], order[20:]):
            df = listings(spark, [{"job_id": j, "crawled_at": t} for j, t in part])
            df.repartition(3).write.mode("append").parquet(inbox)
            rows = run_posting_status(spark, inbox, out, files_per_batch=2).collect()
        got = {r.job_id: (r.status, r.opened_at.astimezone(timezone.utc), r.last_seen.astimezone(timezone.utc), r.n_seen,
                          r.n_reopened) for r in rows}
        assert got == plain_status(sightings)
        # Spells are written with each batch, not kept as a state for every posting.
        assert not list((tmp_path / name / "out").glob("*/state"))
        assert got["gone"][0] == "closed" and got["late"][3:] == (3, 0)
