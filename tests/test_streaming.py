"""Stream jobs on small hand-made feed files: stream results equal batch results, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from marquee.streaming import film_job
from marquee.streaming.film_job import FilmBatchWriter, read_film_tables
from tests.compare import rows_of_spark

T0 = dt.datetime(2020, 1, 1, 9, 0, 0)


def film(day, name, total, online, location="中国大陆", actors=("p", "q"), genres=("g",), director="d"):
    return {"time": day, "movie_name": name, "total_box": total, "online_box": online, "location": location,
            "actors": list(actors), "type": list(genres), "director": director}


# Made-up deliveries: (file name, minutes after T0, lines). Covers a month split over two files,
# two months in one file, a late file for an old month, a re-delivered file, '[]', an empty line,
# a broken line, a bare NaN total, a total written as text, a missing director and invalid amounts.
DELIVERIES = [
    ("film/2018-11-a.json", 0, [
        json.dumps([film("2018-11-01", "A", 100, 40), film("2018-11-02", "B", 150, 0, "中国香港", ["p"])]),
        "[]",
        "",
    ]),
    ("film/2018-11-b.json", 1, [
        json.dumps([film("2018-11-03", "A", 50, 50), film("2018-11-03", "C", 60, 10, "美国", ["r"], [], "e")]),
        '[{"time": "2018-11-04", "movie_name": "C", "total_box": NaN, "online_box": 5}]',
    ]),
    ("film/2018-12.json", 2, [
        json.dumps([film("2018-12-01", "A", 30, 5), film("2019-01-02", "D", 40, 20, "", [], ["h"])]),
        '[{"time": "2018-12-02", "movie_name": "B", "total_box": "70", "online_box": 1}]',
        '[{"time": "2018-12-03", "movie_name": "B", "total_box": 7',
    ]),
    ("film/2018-12.retry.json", 3, [
        json.dumps([film("2018-12-01", "A", 30, 5), film("2019-01-02", "D", 40, 20, "", [], ["h"])]),
    ]),
    ("film/2019-01.json", 4, [
        json.dumps([film("2019-01-05", "A", 10, 11), {"time": "2019-01-06", "movie_name": "E", "total_box": 9,
                                                        "online_box": 3, "location": "中国大陆", "actors": ["q"]}]),
    ]),
    ("film/2018-11-late.json", 5, [
        json.dumps([film("2018-11-20", "B", 500, 100, "中国香港", ["p"]), film("2018-11-21", "C", 10, -1, "美国")]),
    ]),
]

SCHEMA = pa.schema([("file", pa.string()), ("line", pa.int32()), ("arrived", pa.timestamp("us")),
                    ("value", pa.string())])


def deliver(landing: str, deliveries) -> None:
    os.makedirs(landing, exist_ok=True)
    for name, minutes, lines in deliveries:
        arrived = T0 + dt.timedelta(minutes=minutes)
        table = pa.table({"file": [name] * len(lines), "line": list(range(1, len(lines) + 1)),
                          "arrived": [arrived] * len(lines), "value": lines}, schema=SCHEMA)
        path = os.path.join(landing, name.replace("/", "__") + ".parquet")
        pq.write_table(table, path)
        os.utime(path, (arrived.timestamp(), arrived.timestamp()))


def all_records(spark, deliveries):
    rows = [(name, i + 1, T0 + dt.timedelta(minutes=m), line)
            for name, m, lines in deliveries for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line int, arrived timestamp_ntz, value string")


def same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="marquee-stream-")


def test_years_of_a_batch_come_from_its_log(spark, workdir, monkeypatch):
    """Also for made-up batches without a valid row and with a missing day; the batch isn't summed up again."""
    found = []

    def years_and_plan(partials):
        found.append((years := touched_years(partials), partials._jdf.queryExecution().optimizedPlan().toString()))
        return years

    touched_years = film_job.touched_years
    monkeypatch.setattr(film_job, "touched_years", years_and_plan)
    writer = FilmBatchWriter(f"{workdir}/out")
    writer(all_records(spark, [("film/none.json", 0, ["not json", json.dumps([film("2017-01-01", "A", 1, 2)])])]), 0)
    days = [film("2018-03-05", "A", 10, 5), film("2019-03-05", "A", 20, 5), film(None, "B", 3, 1)]
    writer(all_records(spark, [("film/days.json", 1, [json.dumps(days)])]), 1)
    writer(all_records(spark, [("film/late.json", 2, [json.dumps(days[:1])])]), 2)
    assert [years for years, _ in found] == [[], ["2018", "2019", None], ["2018"]]
    assert not any("Aggregate" in plan or "InMemoryRelation" in plan for _, plan in found)
    assert read_film_tables(spark, f"{workdir}/out")["total_box"].where("month = '2018-03'").first().total_month_box == 20


def test_retried_batch_is_idempotent(spark, workdir):
    writer = FilmBatchWriter(f"{workdir}/out")
    records = all_records(spark, DELIVERIES[:2])
    writer(records, 0)
    first = read_film_tables(spark, f"{workdir}/out")["film_box_per_month"].collect()
    writer(records, 0)
    again = read_film_tables(spark, f"{workdir}/out")["film_box_per_month"].collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))
