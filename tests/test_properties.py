"""Randomised checks of the sampling operators against brute-force versions."""

from __future__ import annotations

import hashlib
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from triagekit.operators import profile, sampling


def py_draw(salt: str, key: int) -> float:
    """The keyed draw computed in plain Python: 52 bits of md5(salt:key) / 2^52."""
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:13], 16) / 2**52


rows_strategy = st.lists(
    st.tuples(st.integers(0, 60), st.sampled_from(["a", "b", "c", None])),
    min_size=0, max_size=120,
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, n=st.integers(1, 30), parts=st.integers(1, 5))
def test_cap_matches_brute_force(spark, rows, n, parts):
    # Keys repeat on purpose: a repeated (key, class) pair is a repeated row.
    df = spark.createDataFrame(rows, "event_id bigint, label_binary string").repartition(parts)
    got = Counter(map(tuple, sampling.cap_per_class(df, n).collect()))
    want = Counter()
    for cls in {c for _, c in rows}:
        members = sorted((py_draw("cap:42", k), k) for k, c in rows if c == cls)
        want.update((k, cls) for _, k in members[:n])
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(keys=st.lists(st.integers(0, 10_000), min_size=1, max_size=200))
def test_split_matches_brute_force(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "event_id bigint")
    got = Counter(map(tuple, sampling.assign_split(df).collect()))
    want = Counter()
    for k in keys:
        u = py_draw("split:123", k)
        want[(k, "train" if u < 0.90 else "validation" if u < 0.95 else "test")] += 1
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.integers(0, 500), min_size=1, max_size=80))
def test_histogram_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    hist = profile.length_histogram(df, "x").collect()
    lo, hi = min(values), max(values)
    want = Counter(25 if hi == lo else min((v - lo) * 50 // (hi - lo), 49) for v in values)
    assert [r["count"] for r in hist] == [want.get(b, 0) for b in range(50)]
