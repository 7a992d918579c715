"""Compare sequential operators on long, sliced series with plain Python implementations."""

from bisect import bisect_right
from random import Random

import pytest

from ranktide.operators import slices
from ranktide.operators.alerts import move_alerts
from ranktide.operators.incidents import failure_recoveries
from ranktide.operators.responses import get_lookup_outcomes
from tests.rows import (
    MONDAY,
    make_morning_timestamp,
    ranking,
    make_response,
    table,
    values,
)


@pytest.fixture(autouse=True)
def slice_early(as_if_large, monkeypatch):
    monkeypatch.setattr(slices, "LARGE_GROUP", 50)


def test_alert_baselines_propagate_across_slices(spark):
    rng = Random(6)
    series_by_keyword = {
        "jumpy": [rng.randint(100, 900) for _ in range(400)],
        "creeping": [100 + step * 2 for step in range(900)],
        "flat until the end": [500]
        + [rng.randint(201, 799) for _ in range(900)]
        + [800],
        "short": [100, 399, 400],
    }
    rows, expected = [], []
    for keyword, positions in series_by_keyword.items():
        baseline = positions[0]
        for second, position in enumerate(positions):
            rows.append(
                ranking(
                    keyword,
                    position / 100,
                    checked_at=make_morning_timestamp(MONDAY, second),
                )
            )
            if abs(position - baseline) >= 300:
                expected.append(
                    (keyword, make_morning_timestamp(MONDAY, second), baseline / 100)
                )
                baseline = position

    alerts_df = move_alerts(table(spark, "rankings", rng.sample(rows, len(rows))))
    assert sorted(values(alerts_df, "keyword", "checked_at", "baseline")) == sorted(
        expected
    )


def test_failure_recoveries_finds_next_success_across_slices(spark):
    rng = Random(7)
    successes = [make_morning_timestamp(MONDAY, second) for second in (20, 21, 350)]
    failures = [
        make_morning_timestamp(MONDAY, rng.randrange(400)) for _ in range(600)
    ] + successes
    rows = [
        make_response(i, "hose", ts, error="timeout") for i, ts in enumerate(failures)
    ]
    rows += [make_response(-i, "hose", ts) for i, ts in enumerate(successes, start=1)]

    recoveries_df = failure_recoveries(
        get_lookup_outcomes(table(spark, "lookup_responses", rows))
    )
    expected = [[*successes, None][bisect_right(successes, ts)] for ts in failures]
    assert values(recoveries_df.orderBy("lookup_id"), "recovered_at") == expected
