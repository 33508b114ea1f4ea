"""Merging overlapping exports: latest export wins per date, order-free and idempotent upserts."""

from __future__ import annotations

import datetime as dt
import itertools


from hydrospark.operators import merge
from hydrospark.sources.tables import STATION_SCHEMA
from hydrospark.sources.store import ReadingsTable

D = dt.date
T0 = dt.datetime(2021, 5, 18, 19, 21)


def _rows():
    later = T0 + dt.timedelta(days=180)
    return [
        # export 1, older: two dates
        ("S", "pumps", "ELF-01", "pump", D(2021, 5, 1), 10.0, 1, T0, 5),
        ("S", "pumps", "ELF-01", "pump", D(2021, 5, 2), 11.0, 1, T0, 6),
        # export 2, newer: corrects 2 May (logged twice) and adds 3 May
        ("S", "pumps", "ELF-01", "pump", D(2021, 5, 2), 12.0, 2, later, 4),
        ("S", "pumps", "ELF-01", "pump", D(2021, 5, 2), None, 2, later, 5),
        ("S", "pumps", "ELF-01", "pump", D(2021, 5, 3), 13.0, 2, later, 6),
        # export 3, a second delivery of export 2: same time, larger id, so it wins the tie
        ("S", "pumps", "ELF-01", "pump", D(2021, 5, 3), 13.0, 3, later, 6),
        # undated row is dropped
        ("S", "pumps", "ELF-01", "pump", None, 9.0, 2, later, 7),
    ]


def _brute(rows):
    best = {}
    for r in rows:
        if r[4] is None:
            continue
        key = (r[0], r[1], r[2], r[4])
        best[key] = max(best.get(key, (r[7], r[6])), (r[7], r[6]))
    return sorted((r for r in rows if r[4] is not None and (r[7], r[6]) == best[(r[0], r[1], r[2], r[4])]), key=repr)


def _collect(df):
    return sorted((tuple(r) for r in df.select(*STATION_SCHEMA.fieldNames()).collect()), key=repr)


def test_station_merge_matches_brute_force(spark):
    rows = _rows()
    got = _collect(merge.station_readings_merge(spark.createDataFrame(rows, STATION_SCHEMA)))
    assert got == _brute(rows)
    assert {(r[4], r[6]) for r in got} == {(D(2021, 5, 1), 1), (D(2021, 5, 2), 2), (D(2021, 5, 3), 3)}


def test_upserts_are_order_free_and_idempotent(spark, tmp_path):
    rows = _rows()
    by_export = {e: [r for r in rows if r[6] == e] for e in (1, 2, 3)}
    want = _brute(rows)
    for n, order in enumerate(itertools.permutations((1, 2, 3))):
        table = ReadingsTable(spark, str(tmp_path / f"t{n}"), STATION_SCHEMA, buckets=4)
        for e in order:
            table.upsert(spark.createDataFrame(by_export[e], STATION_SCHEMA), merge.station_readings_merge)
        table.upsert(spark.createDataFrame(by_export[order[0]], STATION_SCHEMA), merge.station_readings_merge)
        assert _collect(table.read()) == want


def test_export_revisions_reports_changed_values(spark):
    from hydrospark.sources.tables import EXPORTS_SCHEMA

    rows = _rows()
    exports = spark.createDataFrame(
        [(1, "S", "pumps", "a.xlsx", T0, T0), (2, "S", "pumps", "b.xlsx", rows[2][7], rows[2][7]), (3, "S", "pumps", "b.xlsx", rows[2][7], rows[2][7])],
        EXPORTS_SCHEMA,
    )
    readings = spark.createDataFrame(rows, STATION_SCHEMA)
    got = merge.export_revisions(readings, exports).collect()
    assert [(r.date, r.old_export_id, r.new_export_id) for r in got] == [(D(2021, 5, 2), 1, 2)]
