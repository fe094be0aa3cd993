"""Consumer lag in seconds against a direct evaluation of the history line per commit."""

import bisect
import re
from collections import Counter, defaultdict

import pytest

from sillage.plans import telemetry as plans

EXCLUDED = re.compile(r"^(test|dev).+")


def _rounded(lag):
    return None if lag is None else round(lag, 4)


def _poll(ts):
    seconds = ts.timestamp()
    return int(seconds // 10 * 10)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lag_seconds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    polls = [r.asDict() for r in spark.read.parquet(f"{folder}/offset_polls.parquet").collect()]
    ends = defaultdict(dict)
    for r in polls:
        if r["kind"] == "end":
            key = (r["topic"], r["partition"])
            p = _poll(r["ts"])
            ends[key][p] = max(ends[key].get(p, r["offset"]), r["offset"])
    series = {k: sorted(v.items()) for k, v in ends.items()}
    want = Counter()
    for r in polls:
        if r["kind"] != "committed" or (r["group_id"] and EXCLUDED.match(r["group_id"])):
            continue
        key = (r["topic"], r["partition"])
        p = _poll(r["ts"])
        points = series.get(key, [])
        times = [t for t, _ in points]
        i = bisect.bisect_right(times, p)
        if i == 0 or times[i - 1] != p:
            continue  # no end offset for this poll
        history = points[max(0, i - 120):i]
        c = r["offset"]
        if c >= history[-1][1]:
            lag = 0.0
        else:
            j = next(k for k, (_, e) in enumerate(history) if e >= c)
            if j == 0:
                lag = 0.0 + (p - history[0][0]) if history[0][1] == c else None
            else:
                (t0, e0), (t1, e1) = history[j - 1], history[j]
                lag = p - (t0 + (c - e0) * (t1 - t0) / (e1 - e0))
        want[(p, r["group_id"], r["topic"], r["partition"], _rounded(lag))] += 1
    got = Counter((int(r.poll_ts.timestamp()), r.group_id, r.topic, r.partition, _rounded(r.lag_seconds))
                  for r in plans.consumer_lag_seconds(spark, folder).collect())
    assert got == want
