"""Property tests: operators against brute-force Python versions on small made-up rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratum.operators import funnels, growth, intervals

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rides_strategy = st.lists(
    st.tuples(
        st.integers(1, 2),
        st.one_of(st.none(), st.integers(0, 4)),
        st.integers(0, 40),
        st.integers(0, 40),
    ),
    min_size=1,
    max_size=25,
)


def brute_loads(rides):
    out = {}
    for rid, (vehicle, n, start, end) in enumerate(rides):
        total = 0
        for oid, (v2, n2, s2, e2) in enumerate(rides):
            w = (n2 or 0) if e2 > s2 else 0
            if v2 == vehicle and (s2, oid) <= (start, rid) and e2 > start:
                total += w
        out[rid] = total
    return out


@SETTINGS
@given(rides_strategy, st.sampled_from([1, 7, 1440]))
def test_occupancy_equals_brute_force(spark, rides, bucket):
    rows = [(v, rid, n, s, e) for rid, (v, n, s, e) in enumerate(rides)]
    df = spark.createDataFrame(rows, "vehicle_id bigint, ride_id bigint, num_passengers int, start_time int, end_time int")
    got = {r.ride_id: r.passengers for r in intervals.occupancy_at_start(df, bucket_minutes=bucket).collect()}
    assert got == brute_loads(rides)


days_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(1, 12)), min_size=1, max_size=30)


def brute_states(pairs, end_day):
    by_user = {}
    for u, d in pairs:
        by_user.setdefault(u, set()).add(d)
    out = {}
    for u, days in by_user.items():
        for d in range(min(days), end_day + 1):
            upto = sorted(x for x in days if x <= d)
            first, last = upto[0], upto[-1]
            prev = upto[-2] if len(upto) > 1 else None
            if first == d:
                state = "new"
            elif last == d:
                state = "retained" if prev == d - 1 else "resurrected"
            else:
                state = "churned" if last == d - 1 else "stale"
            out[(u, d)] = (first, last, state, tuple(upto))
    return out


@SETTINGS
@given(days_strategy)
def test_backfill_equals_brute_force_and_steps(spark, pairs):
    base = dt.date(2023, 1, 1)
    end = base + dt.timedelta(days=13)
    df = spark.createDataFrame([(u, base + dt.timedelta(days=d - 1)) for u, d in pairs], "user_id string, day date").distinct()
    got = {
        (r.user_id, (r.date - base).days + 1): (
            (r.first_active_date - base).days + 1,
            (r.last_active_date - base).days + 1,
            r.daily_active_state,
            tuple((x - base).days + 1 for x in r.dates_active),
        )
        for r in growth.growth_backfill(df, end).collect()
    }
    assert got == brute_states(pairs, 14)

    snapshot = None
    for offset in range(14):
        day = base + dt.timedelta(days=offset)
        users = df.filter(df.day == day).select("user_id")
        snapshot = spark.createDataFrame(growth.growth_step(snapshot, users, day).collect(), growth.SNAPSHOT_SCHEMA)
    last_day = {k: v for k, v in got.items() if k[1] == 14}
    stepped = {
        (r.user_id, 14): (
            (r.first_active_date - base).days + 1,
            (r.last_active_date - base).days + 1,
            r.daily_active_state,
            tuple((x - base).days + 1 for x in r.dates_active),
        )
        for r in snapshot.collect()
    }
    assert stepped == last_day


events_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), st.sampled_from(["/s", "/d", "/x"]), st.integers(0, 47)),
    min_size=1,
    max_size=30,
)


def _text_time(slot):
    day = 1 + slot // 24
    return f"2023-01-{day:02d} {slot % 24:02d}:00:00"


@SETTINGS
@given(events_strategy)
def test_conversion_equals_pair_table(spark, events):
    rows = [(u, url, _text_time(t)) for u, url, t in events]
    df = spark.createDataFrame(rows, "user_id bigint, url string, event_time string")
    conv = {r.user_id: r.converted for r in funnels.funnel_user_conversion(df, "/s", "/d").collect()}
    pairs = funnels.funnel_pairs(funnels.dedupe_events(df, ["/s", "/d"]))
    via_pairs = {r.user_id for r in pairs.filter("first_url = '/s' AND second_url = '/d'").collect()}
    entered = {u for u, url, _ in events if u is not None and url == "/s"}
    assert set(conv) == entered
    assert {u for u, c in conv.items() if c == 1} == via_pairs


seasons_strategy = st.lists(st.tuples(st.sampled_from(["p", "q"]), st.integers(2000, 2015), st.sampled_from([10.0, 20.0, 25.0])), min_size=1, max_size=30)
