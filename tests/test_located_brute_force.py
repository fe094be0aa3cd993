"""Located-sale jobs that read sender timestamps, against a plain-Python reading of every row."""

import datetime as dt
import re
from collections import Counter

import pytest
from hypothesis import strategies as st

from sillage.plans import located as plans

UTC = dt.timezone.utc
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|([+-])(\d{2}):(\d{2}))?$",
                 re.ASCII)


def _iso(text, zone_required=False):
    m = ISO.match(text)
    if not m or (zone_required and m.group(8) is None):
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    micros = int((m.group(7) or "").ljust(6, "0")[:6] or 0)
    try:
        value = dt.datetime(y, mo, d, h, mi, s, micros, tzinfo=UTC)
    except ValueError:
        return None
    if m.group(9):
        hours, minutes = int(m.group(10)), int(m.group(11))
        if hours > 18 or minutes > 59:
            return None
        offset = dt.timedelta(hours=hours, minutes=minutes)
        value = value - offset if m.group(9) == "+" else value + offset
    return value.replace(tzinfo=None)


def _any(text):
    if text is None:
        return None
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}_\d{6}", text, re.ASCII):
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d_%H%M%S")
        except ValueError:
            return None
    if ISO.match(text):
        return _iso(text)
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text, re.ASCII):
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d")
        except ValueError:
            return None
    if re.fullmatch(r"\d{1,15}", text, re.ASCII):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(text))
    return None


def _coordinates(text):
    if text is None or "," not in text:
        return None, None

    def number(part):
        try:
            value = float(part.strip())
        except ValueError:
            return None
        return None if value != value or value in (float("inf"), float("-inf")) else value

    return number(text.rsplit(",", 1)[0]), number(text.split(",", 1)[1])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sales(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    rows = spark.read.parquet(f"{folder}/ventes_geo.parquet").collect()
    return folder, [r.asDict() for r in rows]


def test_parse_timestamp_any(spark, sales):
    folder, rows = sales
    want = Counter((r["event_id"], _any(r["agent_timestamp"])) for r in rows)
    got = Counter(tuple(r) for r in plans.parse_timestamp_any(spark, folder).collect())
    assert got == want


def test_validation(spark, sales):
    folder, rows = sales
    want = Counter()
    for r in rows:
        lon, lat = _coordinates(r["location"])
        instant = _iso(r["agent_timestamp"], zone_required=True) if r["agent_timestamp"] else None
        if lon is None or lat is None or not (-180 <= lon <= 180 and -90 <= lat <= 90):
            reason = "location"
        elif r["prix"] is None or r["prix"] < 0:
            reason = "prix"
        elif r["typeproduit"] is None or r["typeproduit"].strip() == "":
            reason = "typeproduit"
        elif instant is None:
            reason = "agent_timestamp"
        else:
            reason = None
        ok = reason is None
        want[(r["event_id"], "ok" if ok else "quarantine", reason, lon if ok else None, lat if ok else None,
              instant if ok else None)] += 1
    got = Counter(tuple(r) for r in plans.located_sales_validation(spark, folder).collect())
    assert got == want


def test_late_arrival_profile(spark, sales):
    folder, rows = sales
    days = {}
    for r in rows:
        day = r["ingested_at"].date()
        event = _any(r["agent_timestamp"])
        n, late, worst, unparsed = days.get(day, (0, 0, None, 0))
        if event is None:
            days[day] = (n, late, worst, unparsed + 1)
            continue
        delay = (r["ingested_at"] - event).total_seconds()
        days[day] = (n + 1, late + (delay > 3600), delay if worst is None else max(worst, delay), unparsed)
    got = {r.day: (r.rows, r.late_1h, r.max_delay_s, r.unparsed)
           for r in plans.late_arrival_profile(spark, folder).collect()}
    assert got.keys() == days.keys()
    for day, (n, late, worst, unparsed) in days.items():
        g = got[day]
        assert (g[0], g[1], g[3]) == (n, late, unparsed)
        assert (g[2] is None and worst is None) or g[2] == pytest.approx(worst, abs=1e-6)


_two = st.integers(0, 99).map(lambda v: f"{v:02d}")
_date = st.builds(lambda y, m, d: f"{y:04d}-{m}-{d}", st.integers(1970, 2100), _two, _two)
_time = st.builds(lambda h, mi, s: f"{h}:{mi}:{s}", _two, _two, _two)
_fraction = st.one_of(st.just(""), st.integers(1, 9).flatmap(
    lambda n: st.text("0123456789", min_size=n, max_size=n).map(lambda t: "." + t)))
_zone = st.one_of(st.just(""), st.just("Z"), st.builds(lambda sign, h, m: f"{sign}{h}:{m}",
                                                     st.sampled_from("+-"), _two, _two))
_texts = st.one_of(
    st.builds(lambda d, t, f, z: f"{d}T{t}{f}{z}", _date, _time, _fraction, _zone),
    st.builds(lambda d, t: f"{d}_{t.replace(':', '')}", _date, _time),
    _date,
    st.integers(0, 4_102_444_800_000).map(str),
    st.text(max_size=12),
)
