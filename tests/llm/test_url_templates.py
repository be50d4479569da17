"""Path templates on large and deep hosts. All addresses and labels are made up for the test."""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import functions as F

from contrail.llm import url_filter


def test_bad_sections_are_found_on_large_and_deep_hosts(spark):
    sections = [f"part-{letter}{other}" for letter in ascii_lowercase for other in "xy"]
    urls = [f"http://large.net/{section}/{n}" for section in [*sections, "bad"] for n in range(12)]
    urls += [f"http://deep.net/a/b/c/d/e/{section}/{n}" for section in ("fine", "bad") for n in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = pages.select("url", (~F.contains("url", F.lit("/bad/"))).alias("good"))
    unseen = [f"http://large.net/bad/{n}/more" for n in range(3)] + ["http://large.net/new/1"]
    pages = pages.unionAll(spark.createDataFrame([(9000 + n, url) for n, url in enumerate(unseen)], pages.schema))
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, labelled).collect()}
    assert {n for n, verdict in found.items() if verdict == "block"} == {
        n for n, url in [*enumerate(urls), *enumerate(unseen, 9000)] if "/bad/" in url}


def test_sections_are_judged_by_their_own_labels(spark):
    rows = [(f"http://h.net/{part}{n}/{page}", page < n) for part in ("mp", "s") for n in range(13) for page in range(12)]
    labelled = spark.createDataFrame(rows, "url string, good boolean")
    pages = spark.createDataFrame([(n, f"http://h.net/{part}{n}/99") for part in ("mp", "s") for n in range(13)],
                                  "page_id long, url string")
    found = sorted(map(tuple, url_filter.judge_urls(pages, labelled).select("page_id", "verdict").distinct().collect()))
    assert [v for n, v in found if n < 4] == ["block"] * 4 and [v for n, v in found if n > 8] == ["allow"] * 4
