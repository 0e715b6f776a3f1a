"""Payload extraction on small made-up pages and responses (all hosts, titles and names are invented)."""

from __future__ import annotations

import datetime as dt
import json

from marquee.operators import catalog, extract

DAY = dt.date(2019, 3, 4)
SCHEMA = "day date, kind string, url string, final_url string, status int, body string"

ONLINE_PAGE = (
    "<html><body><div><p>unclosed<table><tbody>"
    "<tr><td><a href='/film/77/boxoffice' title='甲'>甲</a></td><td><a>0.57万</a></td><td>3</td><td>-</td>"
    "<td>12</td><td><a>340</a></td></tr>"
    "<tr><td><a href='/film/78/boxoffice' title='乙'>乙</a></td><td></td><td>1</td><td>-</td><td>5</td><td>9</td></tr>"
    "<tr><td><a href='/film/79/boxoffice' title='丙'>丙</a></td><td>1.2亿</td><td>1</td><td>-</td><td>5</td></tr>"
    "<tr><td><a href='/film/80/boxoffice' title='丁'>丁</a></td><td>88</td><td>1</td><td>-</td><td>6</td><td>7</td></tr>"
    "</tbody></table></body></html>"
)

DETAIL_PAGE = (
    "<html><body><ul>"
    "<li><strong>导演：</strong><ul><li><a title='导一'>导一</a></li><li><a title='导二'>导二</a></li></ul></li>"
    "<li><strong>主演：</strong><a>甲．乙</a><a>丙</a><a>甲．乙</a><a>丙丁</a></li>"
    "<li><strong>片长：</strong>约 1小时 35 分</li>"
    "<li><strong>类型：</strong><ul><li><a title='剧情'>剧情</a></li><li><a title='爱情'>爱情</a></li></ul></li>"
    "</ul><p>ad</body></html>"
)

CREDIT_PAGE = (
    "<div id='info'><span><span class='pl'>导演</span>: <span class='attrs'><a> 导一 </a></span></span><br/>"
    "<span><span class='pl'>编剧</span>: <span class='attrs'><a>编一</a> / <a></a></span></span><br/>"
    "<span class='actor'><span class='pl'>主演</span>: <span class='attrs'><a>演一</a> / <a>演二</a></span></span>"
    "<span property='v:genre'>剧情</span> / <span property='v:genre'>喜剧</span></div>"
)

CARDS_PAGE = (
    "<div class='card'><h4><a title='甲' href='/film/1'>甲</a></h4><p><span>累计票房：1.11亿</span></p></div>"
    "<div class='card'><h4><a title='乙' href='/film/2'>乙</a></h4><p><span>累计票房：--</span></p></div>"
    "<div class='card'><h4><a title='丙' href='/film/3'>丙</a></h4><p><span>累计票房：7221.17万</span></p></div>"
)


def payloads(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_online_sales_rows(spark):
    df = payloads(spark, [(DAY, "online_list", "u1", "u1", 200, ONLINE_PAGE)] * 2)
    got = sorted(tuple(r) for r in extract.online_sales(df).collect())
    assert got == [(DAY, 0, "77", "甲", 5700, 12, 340), (DAY, 3, "80", "丁", 88, 6, 7)]


def test_film_details(spark):
    base = "https://films.example.org/film/"
    df = payloads(spark, [(DAY, "film_detail", base + "31", base + "31", 200, DETAIL_PAGE),
                          (DAY, "film_detail", base + "32", base + "32", 200, "<li><strong>片长：</strong>未知</li>")])
    got = {r["film_id"]: r for r in extract.film_details(df).collect()}
    one = got["31"]
    assert one["director"] == "导一" and one["tag"] == ["剧情", "爱情"] and one["duration"] == 135
    assert one["actors"] == ["甲·乙", "丙"] and one["location"] is None
    assert got["32"]["duration"] is None and got["32"]["actors"] is None


def test_credit_pages_reject_redirects(spark):
    url = "https://movie.example.net/subject/1/"
    df = payloads(spark, [(DAY, "credits", url, url, 200, CREDIT_PAGE),
                          (DAY, "credits", url + "x", "https://movie.example.net/login", 200, CREDIT_PAGE)])
    lists, rejected = extract.credit_pages(df)
    row = lists.collect()
    assert len(row) == 1
    assert (row[0]["directors"], row[0]["editors"], row[0]["casts"], row[0]["types"]) == (
        ["导一"], ["编一"], ["演一", "演二"], ["剧情", "喜剧"])
    assert [r["url"] for r in rejected.collect()] == [url + "x"]


def test_merge_keeps_longer_lists_only(spark):
    base = spark.createDataFrame(
        [("u", "t", "7", ["a"], ["x", "y"], [], ["g"])],
        "url string, title string, rate string, directors array<string>, casts array<string>, "
        "editors array<string>, types array<string>")
    pages = spark.createDataFrame([("u", ["a", "b"], ["z"], ["e"], ["g"])],
                                  "url string, directors array<string>, casts array<string>, editors array<string>, "
                                  "types array<string>")
    merged = catalog.merge_credits(base, pages).first()
    assert (merged["directors"], merged["casts"], merged["editors"], merged["types"]) == (
        ["a", "b"], ["x", "y"], ["e"], ["g"])
    again = catalog.merge_credits(catalog.merge_credits(base, pages), pages).first()
    assert again == merged


def test_lifetime_cards(spark):
    df = payloads(spark, [(DAY, "lifetime_list", "l", "l", 200, CARDS_PAGE)])
    got = sorted(tuple(r) for r in extract.lifetime_box(df).collect())
    assert got == [("丙", 72211700), ("甲", 111000000)]


def test_json_responses(spark):
    ok = '{"status": "success", "data": [{"provinceId": 101, "provinceName": "广东", "boxoffice": "0.57万"}]}'
    rows = [
        (DAY, "province", "p", "p", 200, ok), (DAY, "province", "p", "p", 200, ok),
        (DAY, "province", "q", "q", 200, '{"status": "error", "data": []}'),
        (DAY, "province", "r", "r", 500, '{"status": "success", "data": [1]}'),
        (DAY, "province", "s", "s", 200, '{"status": "success", "data": [{"provinceId": 1'),
        (DAY, "city", "c", "c", 200, '{"data": {"a": 1}}'),
        (DAY, "theater", "t", "t", 200, '{"status": "success", "data": [{"theaterName": "x", "boxoffice": 1}]}'),
        (dt.date(2019, 3, 5), "theater", "t2", "t2", 200, '{"status": "success", "data": [{"theaterName": "y"}]}'),
    ]
    df = payloads(spark, rows)
    assert [tuple(r) for r in extract.area_daily_from_responses(df).collect()] == [("2019-03-04", 101, "广东", 5700)]
    kinds = sorted(r["kind"] for r in extract.unwrap_responses(df).collect())
    assert kinds == ["city", "province", "province", "province", "theater", "theater"]
    gaps = {(r["kind"], str(r["day"])): r["attempts"] for r in extract.crawl_gaps(df, "2019-03-04", "2019-03-05").collect()}
    assert len(gaps) == 13 and gaps["province", "2019-03-05"] == 0 and gaps["city", "2019-03-04"] == 1
    assert not {("province", "2019-03-04"), ("theater", "2019-03-04"), ("theater", "2019-03-05")} & gaps.keys()
    records = extract.area_records(df)
    upserted = extract.upsert_theater(records, extract.theater_updates(df))
    got = {r["time"]: r for r in upserted.collect()}
    assert set(got) == {"2019-03-04", "2019-03-05"}
    assert got["2019-03-05"]["data_province"] is None and got["2019-03-05"]["data_theater"] is not None
    twice = extract.upsert_theater(upserted, extract.theater_updates(df))
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, upserted.collect()))


def test_ranking_rows(spark):
    body = ('{"status": "success", "data": [{"rank": 1, "id": 9, "movieName": "甲", "boxOfficeIndexNum": 1.5, '
            '"popShowIndexNum": 2, "showDays": "5", "boxofficeNum": 100, "totalBoxofficeNum": 900, '
            '"boxOfficeRate": "12.34%", "scheduleRate": "0.005%", "ticketSeatRate": "100%", "avgPerson": "4", '
            '"seat": "1万", "showCount": "3", "person": "2", "tickes": "2", "releaseDay": "点映"}]}')
    df = payloads(spark, [(DAY, "ranking", "k", "k", 200, body)] * 2)
    rows = extract.parse_daily_ranking(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["id"], r["showDays"], r["boxOffice"], r["releaseDay"]) == ("9", 5, 100, 0)
    assert (r["boxOfficeRate"], r["scheduleRate"], r["ticketSeatRate"]) == (0.1234, 0.0001, 1.0)


def test_json_extraction_matches_reference_sql(spark, data_dir):
    from marquee.plans import payloads as jobs
    from marquee.plans import payloads_sql
    from tests.compare import assert_same_rows, duck

    for scale in ("sf0.001", "odd"):
        root = f"{data_dir}/{scale}"
        con = duck(root)
        assert_same_rows(jobs.parse_daily_ranking(spark, root), con, payloads_sql.PARSE_DAILY_RANKING)
        assert_same_rows(jobs.area_extraction(spark, root), con, payloads_sql.AREA_EXTRACTION)


def ranking(*films: tuple[str, str]) -> str:
    """A made-up ranking response of (title, day revenue)."""
    return json.dumps({"status": "success", "data": [{"movieName": name, "boxofficeNum": box} for name, box in films]})


def listing(*films: tuple[str, str]) -> str:
    """A made-up online ranking page of (title, revenue to date)."""
    row = "<tr><td><a href='/film/{0}/boxoffice' title='{1}'>{1}</a></td><td>{2}</td><td>-</td><td>-</td><td>1</td><td>2</td></tr>"
    return "<table><tbody>" + "".join(row.format(70 + i, *film) for i, film in enumerate(films)) + "</tbody></table>"


def test_facts_from_raw_payloads_in_any_order(spark):
    from marquee.plans import payloads as jobs
    from marquee.session import scratch_path

    days = [dt.date(2019, 1, 31), dt.date(2019, 2, 1), dt.date(2019, 2, 2), dt.date(2019, 3, 1)]
    stored = [
        (days[0], "online_list", "l", "l", 200, listing(("甲(3D)", "100"), ("乙", "--"), ("丙", "5"))),
        (days[1], "online_list", "l", "l", 200, listing(("甲", "--"), ("乙", "7"))),
        # Two pages of one day: the text that sorts first comes first.
        (days[2], "online_list", "l", "l", 200, listing(("甲", "140"))),
        (days[2], "online_list", "l", "l", 200, listing(("甲", "160"), ("丁", "1"))),
        (days[3], "online_list", "l", "l", 200, listing(("甲", "150"), ("乙", "--"))),
        (days[0], "film_detail", "http://example.org/film/70", "x", 200, DETAIL_PAGE),
        (days[0], "ranking", "r", "r", 200, ranking(("甲 ", "9"), ("甲", "10"), ("丙", "bad"))),
        (days[0], "ranking", "r", "r", 200, ranking(("甲", "8"))),
        (days[1], "ranking", "r", "r", 500, ranking(("甲", "11"))),
        (days[3], "ranking", "r", "r", 200, ranking(("乙", "12"))),
    ]
    rules = [(1, "alias", r"\(.*\)", ""), (2, "stop", "特别版", "")]
    # Aliased title, market total and online revenue since the last known value. Of two responses for a day the smaller
    # text counts; in it, the entry of exactly the same title.
    want = [
        ("2019-01-31", "丙", None, 5), ("2019-01-31", "乙", None, None), ("2019-01-31", "甲", 10, 100),
        ("2019-02-01", "乙", None, 7), ("2019-02-01", "甲", None, None),
        ("2019-02-02", "丁", None, 1), ("2019-02-02", "甲", None, 20), ("2019-02-02", "甲", None, 40),
        ("2019-03-01", "乙", 12, None), ("2019-03-01", "甲", None, -10),
    ]
    for order in (stored, [*reversed(stored), *stored[:3]]):
        root = scratch_path(spark, "crawl")
        payloads(spark, order).write.parquet(f"{root}/web_payloads.parquet")
        spark.createDataFrame(rules, "pos int, stage string, pattern string, replacement string").write.parquet(f"{root}/title_rules.parquet")
        paths = jobs.write_film_facts(spark, root, f"{root}/out")
        facts = spark.read.parquet(paths["film_daily"]).collect()
        assert sorted((tuple(r)[:4] for r in facts), key=repr) == sorted(want, key=repr)
        assert {r.director for r in facts if r.movie_name == "甲"} == {"导一"}
        assert tuple(spark.read.parquet(paths["match_summary"]).first()) == (10, 7, 3)
        assert ("甲(3D)" in {r.name for r in spark.read.parquet(paths["unmatched"]).collect()}) is False
