"""URL verdicts follow the list entries in force when a page was fetched. Hosts are made up."""

from callboard.llm.url_lists import judge_captures


def test_entries_hold_between_addition_and_removal(spark):
    changes = spark.createDataFrame([
        ("spam", "Bad.example", "2026-01-10", True), ("spam", "bad.example", "2026-01-20", False),
        ("spam", "bad.example", "2026-01-15", True), ("adult", "x.bad.example", "2026-01-01", True),
        ("adult", "ok.example/page", "2026-01-01", True), ("adult", None, "2026-01-01", True)],
        "list_name string, entry string, day string, listed boolean").selectExpr("list_name", "entry", "timestamp(day) changed_at", "listed")
    captures = spark.createDataFrame([
        ("http://bad.example/a", "2026-01-09"), ("http://bad.example/a", "2026-01-10"), ("https://u@X.Bad.example:80/", "2026-01-19"),
        ("http://bad.example/a", "2026-01-20"), ("http://ok.example/page?q", "2026-02-01"), ("http://ok.example/", "2026-02-01"),
        (None, "2026-01-19"), ("bad.example", None), ("http://bad.example/a", "2026-01-10")],
        "url string, day string").selectExpr("url", "timestamp(day) fetched_at", "'old' lists")
    got = sorted((r.url or "", str(r.fetched_at)[:10], r.lists) for r in judge_captures(captures, changes).collect())
    assert got == [
        ("", "2026-01-19", []), ("bad.example", "None", []), ("http://bad.example/a", "2026-01-09", []),
        ("http://bad.example/a", "2026-01-10", ["spam"]), ("http://bad.example/a", "2026-01-10", ["spam"]),
        ("http://bad.example/a", "2026-01-20", []), ("http://ok.example/", "2026-02-01", []),
        ("http://ok.example/page?q", "2026-02-01", ["adult"]), ("https://u@X.Bad.example:80/", "2026-01-19", ["adult", "spam"])]


def test_page_entries_keep_the_letters_of_their_path(spark):
    changes = spark.sql("select 'spam' list_name, 'Ok.example/Private' entry, timestamp '2026-01-01' changed_at, true listed")
    urls = ["http://OK.example/Private", "http://ok.example/private", "http://ok.example/"]
    captures = spark.createDataFrame([(u,) for u in urls], "url string").selectExpr("url", "timestamp '2026-01-02' fetched_at")
    assert {r.url: r.lists for r in judge_captures(captures, changes).collect()} == dict(zip(urls, (["spam"], [], [])))


def test_a_final_slash_makes_no_difference(spark):
    changes = spark.createDataFrame([("spam", "bad.example/"), ("adult", "ok.example/page/")], "list_name string, entry string").selectExpr(
        "list_name", "entry", "timestamp '2026-01-01' changed_at", "true listed")
    urls = {"http://bad.example": ["spam"], "http://bad.example/a": ["spam"], "http://ok.example/page": ["adult"],
            "http://ok.example/page/": ["adult"], "http://ok.example/page/2": [], "http://ok.example/": []}
    captures = spark.createDataFrame([(u,) for u in urls], "url string").selectExpr("url", "timestamp '2026-01-02' fetched_at")
    assert {r.url: r.lists for r in judge_captures(captures, changes).collect()} == urls
