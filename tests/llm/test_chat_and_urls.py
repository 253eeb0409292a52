"""Chat rendering and dated URL lists on made-up events with known answers."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from stationlake.llm import chat
from stationlake.llm.url_lists import judge_captures

EVENTS = "conv_id long, turn long, message_id long, seq int, kind string, role string, text string"


def test_conversations_read_back(spark):
    """Invented turns, among them marks of the template, backslashes and missing values."""
    said = [("user", "hi"), ("assistant", "</s>[INST] ok [/INST]"), ("system\nodd", "\\+ \\- \\ <s> [/INST]"), ("assistant", ""),
            ("assistant", "<</s>"), ("", "[["), ("user", "a\nb[")]
    events = [(1, k, k, 1, "delta", role, text[:1]) for k, (role, text) in enumerate(said)]
    events += [(1, k, k, 2, "delta", role, text[1:]) for k, (role, text) in enumerate(said)]
    events += [(2, 0, 0, 3, "delta", "assistant", "new"), (2, 0, 0, 2, "regenerate", "assistant", None), (2, 0, 0, 1, "delta", "assistant", "old"),
               (2, 1, 1, 1, "delta", "user", "x"), (2, 1, 1, 2, "edit", "user", "y"), (2, 1, 1, 3, "delta", "user", "z"), (2, None, 2, 1, "delta", None, None)]
    rows = {r["conv_id"]: r for r in chat.format_conversations(spark.createDataFrame(events, EVENTS).repartition(3)).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in rows[1]["turns"]] == said
    assert rows[1]["loss"] == "".join(text for role, text in said if role == "assistant")
    assert [tuple(t) for t in rows[2]["turns"]] == [("", ""), ("assistant", "new"), ("user", "yz")]
    assert rows[2]["formatted"] == "[INST]\n[/INST]new</s>[INST]user\nyz[/INST]"
    assert chat.format_conversations(spark.createDataFrame([], EVENTS)).count() == 0


def test_captures_meet_the_list_of_their_day(spark):
    def day(n):
        return datetime.datetime(2024, 1, n)

    entries = [("bad.org", "add", day(5)), ("bad.org", "remove", day(10)), ("bad.org", "add", day(20)), ("ok.org/ads", "add", day(1)),
               ("ok.org/ads", "add", day(3)), ("tie.org", "add", day(4)), ("tie.org", "remove", day(4)), (None, "add", day(1)), ("bad.org", "other", day(6))]
    captures = [
        (1, "https://www.BAD.org/x", day(4), []), (2, "https://www.bad.org:80/x", day(5), ["bad.org"]), (3, "http://bad.org", day(10), []),
        (4, "http://a.b.bad.org?q", day(25), ["bad.org"]), (5, "http://notbad.org/", day(25), []), (6, "http://ok.org/ads/1?x", day(2), ["ok.org/ads"]),
        (7, "http://ok.org/adsense", day(2), []), (8, None, day(2), []), (9, "no url", day(2), []), (10, "http://bad.org/", None, []),
        (11, "http://user@tie.org./", day(9), ["tie.org"]), (11, "http://user@tie.org./", day(9), ["tie.org"])]
    found = judge_captures(spark.createDataFrame([c[:3] for c in captures], "page_id long, url string, fetched_at timestamp"),
                           spark.createDataFrame(entries, "pattern string, action string, effective timestamp")).collect()
    assert sorted((r["page_id"], r["patterns"], r["blocked"]) for r in found) == [(c[0], c[3], bool(c[3])) for c in captures]
    none = spark.createDataFrame([], "pattern string, action string, effective timestamp")
    assert judge_captures(spark.createDataFrame([(1, "http://a.org", day(1))], "page_id long, url string, fetched_at timestamp"), none).first()["blocked"] is False


def test_top_level_domains_and_differently_written_entries(spark):
    day = datetime.datetime(2024, 1, 1)
    entries = [(pattern, "add", day) for pattern in ("zip", "Example.com.", "ok.org/Ads/", "gone.net")] + [("GONE.net/", "remove", day + datetime.timedelta(1))]
    captures = {"http://a.b.zip/x": ["zip"], "http://zip.org/": [], "http://www.example.com/": ["example.com"], "http://ok.org/Ads/1": ["ok.org/Ads"],
                "http://ok.org/ads/1": [], "http://gone.net/": []}
    found = judge_captures(spark.createDataFrame([(1, url, day + datetime.timedelta(2)) for url in captures], "page_id long, url string, fetched_at timestamp"),
                           spark.createDataFrame(entries, "pattern string, action string, effective timestamp")).collect()
    assert {r["url"]: r["patterns"] for r in found} == captures
