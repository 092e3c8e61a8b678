"""A plain-Python, run-by-run statement of decoding, gating and merging.

It reads the landed payloads with the standard ``json`` module and processes
requests one at a time, in order, exactly as the daily job is described, so
the set-based Spark jobs can be checked against it on the small test tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc


class _Invalid(ValueError):
    pass


def _no_constants(name):
    raise _Invalid(name)


def parse_json(body):
    """The JSON value of ``body``, or raise when it is not exactly one strict JSON text."""
    if body is None:
        raise _Invalid("no body")
    return json.loads(body, parse_constant=_no_constants)


def is_valid_json(body) -> bool:
    try:
        parse_json(body)
        return True
    except (ValueError, RecursionError):
        return False


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def naive_utc(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(UTC).replace(tzinfo=None)
    return ts


def parse_time(text):
    if not isinstance(text, str):
        return None
    t = text
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}", t):
        t += ":00"
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    return naive_utc(v) if v.tzinfo else v


def _num(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def _text(v):
    """A JSON value as Spark reads it into a string field: strings as is, others as JSON text."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


# --- decoders: (ok, rows) per payload ------------------------------------------------------


def decode_weather(doc, row):
    hourly = _get(doc, "hourly") if isinstance(doc, dict) else None
    time = _get(hourly, "time")
    if not isinstance(time, list):
        return False, []
    arrays = {}
    for m in ("temperature_2m", "windspeed_10m", "weathercode"):
        a = _get(hourly, m)
        if not isinstance(a, list) or len(a) < len(time):
            return False, []
        arrays[m] = a
    city = json.loads(row["params"]).get("city")
    out = []
    for i, t in enumerate(time):
        code = _num(arrays["weathercode"][i])
        out.append({
            "position": i, "location_city": _text(city), "forecast_date": parse_time(t),
            "temperature_2m": _num(arrays["temperature_2m"][i]), "windspeed_10m": _num(arrays["windspeed_10m"][i]),
            "weathercode": None if code is None else int(code), "_source": row["source"],
        })
    return True, out


POLLUTANTS = (("pm10", "pm10"), ("pm2_5", "pm25"), ("nitrogen_dioxide", "no2"), ("ozone", "o3"))


def decode_air_quality(doc, row):
    hourly = _get(doc, "hourly") if isinstance(doc, dict) else None
    time = _get(hourly, "time")
    if not isinstance(time, list):
        return False, []
    arrays = {}
    for field, _ in POLLUTANTS:
        a = _get(hourly, field)
        if a is not None and (not isinstance(a, list) or len(a) < len(time)):
            return False, []
        arrays[field] = a
    params = json.loads(row["params"])
    loc = params.get("location_id")
    out = []
    for i, t in enumerate(time):
        for field, name in POLLUTANTS:
            a = arrays[field]
            out.append({
                "position": i, "parameter": name, "location_id": None if loc is None else int(loc),
                "location_city": _text(params.get("city")), "value": None if a is None else _num(a[i]),
                "unit": "µg/m³", "measured_at": parse_time(t),
            })
    return True, out


def decode_news(doc, row):
    arts = _get(doc, "articles") if isinstance(doc, dict) else None
    out = []
    if isinstance(arts, list):
        for i, a in enumerate(arts):
            if not isinstance(a, dict):
                continue
            url, title = _text(a.get("url")), _text(a.get("title"))
            if not url or not title:
                continue
            out.append({
                "position": i, "article_id": hashlib.md5(url.encode("utf-8")).hexdigest(), "title": title,
                "description": _text(a.get("description")), "url": url,
                "published_at": parse_time(a.get("publishedAt")), "source_name": _text(_get(a, "source", "name")),
            })
    return True, out


def decode_countries(doc, row):
    if not isinstance(doc, list) or not doc or not isinstance(doc[0], dict):
        return False, []
    c = doc[0]
    if c.get("cca2") is None or _get(c, "name", "common") is None:
        return False, []
    capital = c.get("capital")
    langs = c.get("languages") if isinstance(c.get("languages"), dict) else {}
    curr = c.get("currencies") if isinstance(c.get("currencies"), dict) else {}
    pop = c.get("population")
    return True, [{
        "position": 0, "country_code": _text(c["cca2"]), "country_name": _text(c["name"]["common"]),
        "capital": _text(capital[0]) if isinstance(capital, list) and capital else "",
        "population": pop if isinstance(pop, int) and not isinstance(pop, bool) else None,
        "area_km2": _num(c.get("area")), "region": _text(c.get("region")),
        "languages": [_text(v) for v in langs.values()], "currencies": list(curr.keys()),
    }]


def _first_count(props, key):
    if not isinstance(props, list):
        return None
    for p in props:
        if isinstance(p, dict) and p.get("key") == key:
            text = _text(p.get("value"))
            if text is not None and re.fullmatch(r"[0-9]+", text, flags=re.ASCII) and int(text) < 2 ** 63:
                return int(text)
            return None
    return None


def decode_bikepoints(doc, row):
    if not isinstance(doc, list):
        return False, []
    if any(not isinstance(s, dict) or s.get("id") is None for s in doc):
        return False, []
    day = naive_utc(row["fetched_at"]).date()
    out = []
    for i, s in enumerate(doc):
        props = s.get("additionalProperties")
        out.append({
            "position": i, "station_id": _text(s["id"]), "station_name": _text(s.get("commonName")),
            "lat": _num(s.get("lat")), "lon": _num(s.get("lon")),
            "nb_bikes": _first_count(props, "NbBikes"), "nb_empty_docks": _first_count(props, "NbEmptyDocks"),
            "nb_docks": _first_count(props, "NbDocks"), "snapshot_date": day,
        })
    return True, out


def decode_bank_holidays(doc, row):
    if not isinstance(doc, dict):
        return False, []
    out = []
    for division, v in doc.items():
        events = _get(v, "events")
        if not isinstance(events, list):
            continue
        for i, e in enumerate(events):
            if not isinstance(e, dict) or e.get("title") is None or e.get("date") is None:
                return False, []
            notes = _text(e.get("notes"))
            if "bunting" not in e:
                bunting = False
            elif e["bunting"] is None:
                bunting = None
            else:
                bunting = bool(e["bunting"]) if isinstance(e["bunting"], bool) else None
            out.append({"division": division, "position": i, "title": _text(e["title"]),
                        "holiday_date": _text(e["date"]), "notes": None if notes == "" else notes,
                        "bunting": bunting})
    return True, out


def _double(text):
    if text is None:
        return None
    try:
        v = float(_text(text))
    except ValueError:
        return None
    return v


def decode_crime(doc, row):
    if not isinstance(doc, list):
        return False, []
    for c in doc:
        if not isinstance(c, dict) or not isinstance(c.get("id"), int) or isinstance(c.get("id"), bool):
            return False, []
    out = []
    for i, c in enumerate(doc):
        loc = c.get("location") if isinstance(c.get("location"), dict) else None
        pid = _text(c.get("persistent_id"))
        out.append({
            "position": i, "crime_id": c["id"], "persistent_id": None if pid == "" else pid,
            "category": _text(c.get("category")), "location_type": _text(c.get("location_type")),
            "lat": _double(_get(loc, "latitude")), "lon": _double(_get(loc, "longitude")),
            "street_name": _text(_get(loc, "street", "name")),
            "outcome_status": _text(_get(c, "outcome_status", "category")), "month": _text(c.get("month")),
        })
    return True, out


FEEDS = {
    "weather": (("open-meteo", "open-meteo-archive"), decode_weather),
    "air_quality": (("open-meteo-aq",), decode_air_quality),
    "news": (("newsapi",), decode_news),
    "countries": (("restcountries",), decode_countries),
    "bikepoints": (("tfl-bikepoint",), decode_bikepoints),
    "bank_holidays": (("gov-uk-bank-holidays",), decode_bank_holidays),
    "crime": (("uk-police",), decode_crime),
}


def decode_payload(feed, row):
    """(ok, rows) for one payload row, or (False, []) when it is not a valid 200."""
    if row["http_status"] != 200 or not is_valid_json(row["body"]):
        return False, []
    return FEEDS[feed][1](parse_json(row["body"]), row)


# --- rules -----------------------------------------------------------------------------------

SPECS = {
    "weather": dict(table="raw_weather", key=("forecast_date", "location_city"),
                    required=("forecast_date", "location_city", "temperature_2m"),
                    ranges=(("temperature_2m", -50, 60), ("windspeed_10m", 0, 300), ("weathercode", 0, 99)),
                    source="open-meteo", upsert=False),
    "air_quality": dict(table="raw_air_quality", key=("location_id", "parameter", "measured_at"),
                        required=("parameter", "value", "measured_at"), ranges=(("value", 0, 10000),),
                        source="open-meteo-aq", upsert=False),
    "news": dict(table="raw_news", key=("article_id",), required=("article_id", "title", "url"), ranges=(),
                 source="newsapi", upsert=False),
    "countries": dict(table="raw_countries", key=("country_code",), required=("country_code", "country_name"),
                      ranges=(), source="restcountries", upsert=True),
    "bikepoints": dict(table="raw_tfl_bikepoints", key=("station_id", "snapshot_date"),
                       required=("station_id", "snapshot_date", "nb_docks"),
                       ranges=(("lat", 51, 52), ("lon", -1, 0.5), ("nb_bikes", 0, 100), ("nb_docks", 1, 100)),
                       source="tfl-bikepoint", upsert=False),
    "bank_holidays": dict(table="raw_bank_holidays", key=("division", "holiday_date", "title"),
                          required=("division", "title", "holiday_date"), ranges=(),
                          source="gov-uk-bank-holidays", upsert=False),
    "crime": dict(table="raw_crime", key=("crime_id",), required=("crime_id", "category", "month"), ranges=(),
                  source="uk-police", upsert=False),
}


def report(rows, spec):
    nulls = []
    for c in spec["required"]:
        n = sum(1 for r in rows if r[c] is None)
        if n:
            nulls.append(f"{c}: {n} null(s)")
    ranges = []
    for c, lo, hi in spec["ranges"]:
        n = sum(1 for r in rows if r[c] is not None and (math.isnan(r[c]) or not (lo <= r[c] <= hi)))
        if n:
            ranges.append(f"{c}: {n} value(s) outside [{float(lo)}, {float(hi)}]")
    keys = [tuple(r[k] for k in spec["key"]) for r in rows]
    return {"passed": not nulls and not ranges, "total_records": len(rows), "null_violations": nulls,
            "range_violations": ranges, "duplicate_keys": len(keys) - len(set(keys))}


def is_backfill(row) -> bool:
    params = json.loads(row["params"])
    return row["source"] == "open-meteo-archive" or "past_days" in params or "-backfill-" in row["request_id"]


def requests_of(payloads, predicate):
    """Final attempt per request (by attempt, fetched_at, payload_id), for rows matching ``predicate``."""
    groups = defaultdict(list)
    for r in payloads:
        if predicate(r):
            groups[r["request_id"]].append(r)
    finals = []
    for rid, rows in groups.items():
        rows.sort(key=lambda r: (r["attempt"], naive_utc(r["fetched_at"]), r["payload_id"]))
        finals.append(rows[-1])
    finals.sort(key=lambda r: (naive_utc(r["fetched_at"]), r["request_id"]))
    return finals


def _matches(key, present):
    return None not in key and key in present


def daily_ingest(payloads, raw_rows, feed, gate=True, dedupe=True):
    """Run-by-run daily ingest. Returns (outcomes by request_id, inserted rows with request_id, final table)."""
    spec = SPECS[feed]
    daily_source = FEEDS[feed][0][0]
    runs = requests_of(payloads, lambda r: r["source"] == daily_source and not is_backfill(r))
    table = [dict(r) for r in raw_rows]
    present = {tuple(naive_utc(r[k]) if isinstance(r[k], dt.datetime) else r[k] for k in spec["key"])
               for r in table}
    loaded = set()
    outcomes, inserted = {}, []
    for run in runs:
        ok, rows = decode_payload(feed, run)
        if not ok:
            outcomes[run["request_id"]] = dict(status="failed", rows_extracted=0, rows_inserted=0, duplicate_keys=0,
                                               quality_passed=True, null_violations=[], range_violations=[])
            continue
        rep = report(rows, spec)
        if gate and not rep["passed"]:
            outcomes[run["request_id"]] = dict(status="warning", rows_extracted=len(rows), rows_inserted=0,
                                               duplicate_keys=rep["duplicate_keys"], quality_passed=False,
                                               null_violations=rep["null_violations"],
                                               range_violations=rep["range_violations"])
            continue
        stamp = {"ingested_at": naive_utc(run["fetched_at"]), "_source": spec["source"]}
        n = 0
        if spec["upsert"]:
            seen = set()
            for r in rows:
                k = tuple(r[c] for c in spec["key"])
                if k in seen:
                    continue
                seen.add(k)
                table = [t for t in table if tuple(t[c] for c in spec["key"]) != k] + [{**r, **stamp}]
                n += 1
        else:
            this_run = set()
            for r in rows:
                k = tuple(r[c] for c in spec["key"])
                if _matches(k, present) or k in loaded or (dedupe and k in this_run):
                    continue
                this_run.add(k)
                inserted.append({**r, **stamp, "request_id": run["request_id"]})
                table.append({**r, **stamp})
                n += 1
            loaded |= this_run
        outcomes[run["request_id"]] = dict(status="success", rows_extracted=len(rows), rows_inserted=n,
                                           duplicate_keys=rep["duplicate_keys"], quality_passed=rep["passed"],
                                           null_violations=rep["null_violations"],
                                           range_violations=rep["range_violations"])
    return outcomes, inserted, table


def backfill(payloads, raw_rows, feed, predicate, skip=()):
    """One insert-only merge of every backfill request; None when the backfill must fail."""
    spec = SPECS[feed]
    runs = requests_of(payloads, predicate)
    batch = []
    for run in runs:
        if run["http_status"] in skip:
            continue
        ok, rows = decode_payload(feed, run)
        if not ok:
            return None
        batch.extend(rows)
    present = {tuple(naive_utc(r[k]) if isinstance(r[k], dt.datetime) else r[k] for k in spec["key"])
               for r in raw_rows}
    out, seen = [], set()
    for r in batch:
        k = tuple(r[c] for c in spec["key"])
        if _matches(k, present) or k in seen:
            continue
        seen.add(k)
        out.append(r)
    return out
