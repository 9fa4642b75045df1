import datetime as dt
import random

from crmscope.streaming.inactivity import inactivity_alerts, update_batch

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def alerts(spark, target, as_of):
    rows = inactivity_alerts(spark, target, as_of=as_of.isoformat(sep=" "), quiet_days=10).selectExpr(
        "customer_id", "unix_seconds(quiet_since)", "unix_seconds(resumed_at)", "quiet_days").collect()
    return sorted((tuple(r) for r in rows), key=lambda r: r[:2])


def expected(events, as_of):
    out = []
    for customer in {c for c, _ in events if c is not None}:
        times = sorted({t for c, t in events if c == customer and t < as_of})
        for t, after in zip(times, [*times[1:], None]):
            gap = (after or as_of) - t
            if gap >= dt.timedelta(days=10):
                out.append((customer, int(t.timestamp()), after and int(after.timestamp()), gap.days))
    return sorted(out, key=lambda r: r[:2])


def test_late_repeated_and_replayed_events(spark, tmp_path):
    """Made-up events in three batches: after each, the alerts are those of all events seen so far."""
    rng = random.Random(5)
    events = [(rng.choice([1, 2, 3, 4, None]), START + dt.timedelta(hours=rng.randrange(0, 24 * 150, 6))) for _ in range(60)]
    events += [(5, START), (5, START + dt.timedelta(days=10)), (6, START), (6, START + dt.timedelta(days=10, seconds=-1))]
    rng.shuffle(events)
    batches = [events[:20], events[20:45] + events[:5], events[45:]]
    target, apply, seen = str(tmp_path / "spans"), update_batch(str(tmp_path / "spans"), quiet_days=10), []
    for number, rows in enumerate(batches):
        seen += rows
        for _ in range(2):  # the second time it is a replay
            apply(spark.createDataFrame(rows, "customer_id bigint, event_ts timestamp"), number)
        for days in (90, 151):
            as_of = START + dt.timedelta(days=days)
            assert alerts(spark, target, as_of) == expected(seen, as_of)


def test_no_events(spark, tmp_path):
    target = str(tmp_path / "spans")
    update_batch(target)(spark.createDataFrame([], "customer_id bigint, event_ts timestamp"), 0)
    assert inactivity_alerts(spark, target).collect() == []
