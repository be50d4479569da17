"""Loads of landed files: broken lines, empty files and vanished routes. All files are made up for the tests."""

from __future__ import annotations

import json
import os

from contrail.plans.landed_files import load_flight_files, load_weather_files

DAY = {"date": "2024-01-05", "prcp": 1, "tavg": 2.5}
RECORD = {"type": "departure", "status": "active", "flight": {"iataNumber": "xa1"},
          "departure": {"iataCode": "jfk", "scheduledTime": "2024-01-05t11:00:00.000"}}


def put(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join(lines))


def test_weather_lines_are_checked_and_vanished_routes_go(spark, scratch):
    landing, out = f"{scratch}/raw/weather", f"{scratch}/out"
    good = json.dumps({"data": [DAY, {**DAY, "date": "never", "wspd": None}, None]})
    put(f"{landing}/JFk-LAX/a b+c.json", good, "", good)
    put(f"{landing}/ORD-LAX/b.json", '{"data": null}', '{"data": []}', '{"data": [{"tavg": "warm"}]}', '{"data": [7]}',
        '{"error": 1}', '{"data": 1}', "[]", '{"data": [', json.dumps({"data": [{"date": "2024-01-06", "more": 1}]}))
    put(f"{landing}/ORD-LAX/empty.json")
    rows = load_weather_files(spark, f"{scratch}/raw", out).collect()
    assert sorted((r.file_path, r.route, str(r.date), r.avg_precipitation_mm, r.avg_temperature) for r in rows
                  if r.avg_temperature) == [("raw/weather/JFk-LAX/a b+c.json", "jfk-lax", day, 1.0, 2.5)
                                            for day in ("2024-01-05",) * 2 + ("None",) * 2]
    assert len(rows) == 7 and [r.route for r in rows if str(r.date) == "2024-01-06"] == ["ord-lax"]
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert sorted(r.reason for r in rejects) == ["missing required field", "not a record", "unparseable"] + ["wrong type"] * 3
    assert {r.file_path for r in rejects} == {"raw/weather/ORD-LAX/b.json"}
    assert sorted(os.listdir(f"{out}/curated"))[-2:] == ["route_folder=jfk-lax", "route_folder=ord-lax"]
    os.rename(f"{landing}/JFk-LAX", f"{scratch}/gone")
    assert {r.route for r in load_weather_files(spark, f"{scratch}/raw", out).collect()} == {"ord-lax"}
    assert [name for name in os.listdir(f"{out}/curated") if "=" in name] == ["route_folder=ord-lax"]


def test_every_flight_file_is_counted(spark, scratch):
    line = json.dumps(RECORD)
    files = {"0.json": "", "1.json": " \n", "2.json": "[]", "3.json": f"[{line}, {line}, 5]", "4.json": f"{line}\n{{\n{line}",
             "deep/é 5.json": line, "6.json": "<html>"}
    for name, text in files.items():
        put(f"{scratch}/in/{name}", text)
    for _ in range(2):
        load = load_flight_files(spark, f"{scratch}/in", f"{scratch}/out")
        assert sorted(tuple(r)[:4] for r in load.files.collect()) == sorted([
            ("0.json", 0, 0, 1), ("1.json", 2, 0, 1), ("2.json", 2, 0, 0), ("3.json", len(files["3.json"]), 2, 1),
            ("4.json", len(files["4.json"]), 2, 1), ("é 5.json", len(line), 1, 0), ("6.json", 6, 0, 1)])
        assert tuple(load.reconciliation.first()) == (5, 5, True) and load.records.count() == 5
    assert dict(map(tuple, load.null_profile.collect()))["delay"] == 5


def test_empty_folders_load(spark, scratch):
    os.makedirs(f"{scratch}/in")
    assert load_flight_files(spark, f"{scratch}/in", f"{scratch}/out").files.count() == 0
    assert load_weather_files(spark, f"{scratch}/in", f"{scratch}/weather").count() == 0
