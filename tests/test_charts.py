"""Chart frames and dashboard answers against their reference SQL, and what has to hold between them."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marquee.operators import charts
from marquee.plans import charts as jobs
from marquee.plans import charts_sql, monthly
from marquee.session import scratch_path
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("name", ["chart_frames", "dashboard_answers"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    assert_same_rows(getattr(jobs, name)(spark, root), duck(root), getattr(charts_sql, name.upper()))


def test_newest_frames_are_the_leaderboards(spark, small_root):
    frames = jobs.chart_frames(spark, small_root)
    newest = frames.join(frames.groupBy("chart").agg(F.max("month").alias("month")), ["chart", "month"]).orderBy("rank").collect()
    films = [(r.rank, r.name, r.total_box, r.online_box) for r in newest if r.chart == "film_box"]
    assert films == [tuple(r)[:4] for r in monthly.top_films(spark, small_root).collect()]
    actors = [(r.rank, r.name, r.month, r.total_box, r.online_box) for r in newest if r.chart == "actor_box"]
    assert actors == [tuple(r) for r in monthly.top_actors(spark, small_root).collect()]


def test_leaders_without_input_keep_their_places(spark):
    # Made-up film-months: few films earn in any one month, and many totals are equal.
    draw = random.Random(8)
    earned = {(f"film {f}", f"2019-{m:02}"): draw.choice([0, 1, 1, 2, 5]) for f in range(12) for m in range(1, 13) if draw.random() < 0.25}
    rows = [(f, m, box, 0, "", [], [], "") for (f, m), box in earned.items()]
    table = spark.createDataFrame(rows, "movie_name string, month string, total_box bigint, online_box bigint, location string, "
                                        "actors array<string>, type array<string>, director string")
    want = []
    for month in sorted({m for _, m in earned}):
        totals: dict[str, int] = {}
        for (f, m), box in earned.items():
            if m <= month:
                totals[f] = totals.get(f, 0) + box
        leaders = sorted(totals.items(), key=lambda x: (-x[1], x[0]))[:3]
        want += [(month, rank, *leader) for rank, leader in enumerate(leaders, 1)]
    got = charts.film_frames(table, 3).select("month", "rank", "name", "total_box").orderBy("month", "rank").collect()
    assert [tuple(r) for r in got] == want


def test_each_answer_is_written_as_json(spark, small_root):
    out = scratch_path(spark, "dashboard-test")
    answers = jobs.write_dashboard_answers(spark, small_root, out)
    counts = {r.chart: r["count"] for r in answers.groupBy("chart").count().collect()}
    folder = Path(out.removeprefix("file:")) / "answers"
    for chart, n in counts.items():
        lines = [json.loads(x) for part in sorted((folder / f"chart={chart}").glob("*.json")) for x in part.read_text().splitlines()]
        assert sorted(x["pos"] for x in lines) == list(range(n))
