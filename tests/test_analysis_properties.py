"""Stability and pair scoring against a plain-Python version of the rules
on generated records (names, flags and popularity values are made up)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.plans.pairs import top_pairs
from marquee.plans.stability import stable_people
from marquee.sources.catalog import distinct_records

CONTROL = "".join(chr(c) for c in range(0x21))
names = st.sampled_from(["Ann", " Ann", "Ann\t", "Bo", "bo", "", " ", None, "Cy ", "Dee"])
flags = st.sampled_from(["Yes", " Yes", "yes", "No", "", None, "Y"])
popularity = st.one_of(st.none(), st.integers(min_value=-30, max_value=130))

SCHEMA = "record_id bigint, actor string, actress string, popularity int, awards string"


@st.composite
def catalogues(draw):
    rows = []
    for i in range(draw(st.integers(min_value=1, max_value=40))):
        row = (i, draw(names), draw(names), draw(popularity), draw(flags))
        rows.append(row)
        if draw(st.booleans()) and draw(st.booleans()):
            rows.append(row)  # a redelivered copy
    return rows


def trunc_div(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def expected_stable(rows, k=5):
    values: dict[str, list[int]] = {}
    for _, actor, _, p, _ in {r[0]: r for r in rows}.values():
        if actor is not None and actor != "" and p is not None:
            values.setdefault(actor.strip(CONTROL), []).append(p)
    stats = []
    for name, xs in values.items():
        m = trunc_div(sum(xs), len(xs))
        var = sum((x - m) ** 2 for x in xs) / len(xs)
        stats.append((name, float(m), var, math.sqrt(var)))
    stats.sort(key=lambda s: (-s[1], s[2], s[0]))
    return stats[:k]


def expected_pairs(rows, k=3):
    sums: dict[str, list[int]] = {}
    for _, actor, actress, p, awards in {r[0]: r for r in rows}.values():
        if not actor or not actress or not awards or p is None:
            continue
        value = p if awards.strip(CONTROL) == "Yes" else math.floor(p + p * 0.1 + 0.5)
        acc = sums.setdefault(actor.strip(CONTROL) + ";" + actress.strip(CONTROL), [0, 0])
        acc[0] += value
        acc[1] += 1
    best: dict[int, str] = {}
    for pair, (total, n) in sums.items():
        score = trunc_div(total, n)
        best[score] = max(best.get(score, pair), pair)
    return sorted(((pair, score) for score, pair in best.items()), key=lambda t: -t[1])[:k]


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=catalogues())
def test_stability_and_pairs_match_plain_python(spark, rows):
    records = distinct_records(spark.createDataFrame(rows, SCHEMA))
    got = [(r.name, r.mean, r.variance, r.stddev)
           for r in stable_people(records, "actor").orderBy("position").collect()]
    want = expected_stable(rows)
    assert [g[0] for g in got] == [w[0] for w in want]
    for g, w in zip(got, want):
        assert g[1] == w[1] and math.isclose(g[2], w[2]) and math.isclose(g[3], w[3])
    got_pairs = [tuple(r) for r in top_pairs(records).orderBy("score", ascending=False).collect()]
    assert got_pairs == expected_pairs(rows)
