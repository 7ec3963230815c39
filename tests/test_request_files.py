"""Raw request files. All requests are made up for the test."""

import json
import os
import uuid

from creditloop.sources.request_files import read_request_files, take_in_requests

BODIES = ['{"a": 1}', '{"a": 1}', "line\nbreak é 日本 \\ \"", "", None, "not json {"]


def write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as file:
        file.write("\n".join(lines) + "\n")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_ids_and_times_survive_reading_again(spark, scratch):
    folder = f"{scratch}/in coming"
    lines = [json.dumps({"endpoint": "single", "body": body}) for body in BODIES]
    given = {"endpoint": "batch", "body": "{}", "request_id": "r1", "received_at": "2026-01-02T03:04:05.678901+00:00"}
    lines += [json.dumps(given), json.dumps(given), json.dumps(given | {"received_at": None}), "cut off {"]
    write(folder, "a.json", lines)
    first = rows(read_request_files(spark, folder))
    assert len(first) == 10
    assert sorted(r[3] for r in first if r[3]) == sorted([b for b in BODIES if b] + ["{}"] * 3 + ["cut off {"])
    kept = [r for r in first if not r[4]]
    assert [(r[0], r[1].microsecond) for r in kept] == [("r1", 678901)] * 2
    stamped = [r[0] for r in first if r[4]]
    assert len(set(stamped)) == 8 and all(str(uuid.UUID(i)) == i for i in stamped)
    # Another file changes no earlier row, though it holds the same requests.
    write(folder, "b.json", lines[::-1])
    both = rows(read_request_files(spark, folder))
    assert len(both) == 20 and set(first) < set(both) and len({r[0] for r in both if r[4]}) == 16


def test_files_are_taken_in_once(spark, scratch):
    folder, table = f"{scratch}/raw", f"{scratch}/table"
    write(folder, "a.json", [json.dumps({"endpoint": "single", "body": "x"})] * 3)
    assert [take_in_requests(spark, folder, table) for _ in range(2)] == [1, 0]
    write(folder, "b c.json", [json.dumps({"endpoint": "single", "body": "x"})])
    assert [take_in_requests(spark, folder, table) for _ in range(2)] == [1, 0]
    assert rows(spark.read.parquet(table).drop("source_file")) == rows(read_request_files(spark, folder))
