"""Rules and learned judgement of web addresses; all addresses are made up."""

from __future__ import annotations

from marketlens.llm import urls

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("a.org/es/", "block"), ("a.org/es/", "allow")]


def judged(spark, addresses, weights=None, bias=-1.0):
    pages = spark.createDataFrame([(i, a, "mine", 1) for i, a in enumerate(addresses)], "page_id int, url string, rule string, other int")
    return [tuple(r) for r in urls.judge(pages, RULES, weights or [0.0] * urls.BUCKETS, bias)
            .select("host", "path", "rule", "verdict").orderBy("page_id").collect()]


def test_parts_and_the_longest_rule(spark):
    found = judged(spark, ["https://WWW.Example.ORG/es/1?x=/y", "http://example.org/Es/", "http://example.org?q", "x://myexample.org/es/#f", "http://b.a.org/es/",
                           "http://com/a://b/c", "no address", "", None, "\n://Ä.org/\n?"])
    assert found == [("www.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/Es/", "org/", "allow"),
                     ("example.org", "", None, "allow"), ("myexample.org", "/es/", "org/", "allow"), ("b.a.org", "/es/", "a.org/es/", "block"),
                     ("com", "/a://b/c", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
                     ("Ä.org", "/\n", "org/", "allow")]


def test_learned_weights_tell_held_out_addresses(spark):
    bad, good = ["casino", "poker", "jackpot", "bets"], ["museum", "library", "school", "garden"]
    rows = [(f"http://{a}-{b}.example/{i}", label) for label, words in ((1, bad), (0, good)) for i, a in enumerate(words) for b in words if a != b]
    weights, bias = urls.train(spark.createDataFrame(rows + [("http://x", None)] + rows[:3], "url string, bad int"))
    held_out = [f"https://www.{w}.example/en/{n}" for w in bad + good for n in (7, 12345)] + ["https://casino.example/" + "casino/" * 20_000]
    assert [v for *_, v in judged(spark, held_out, weights, bias)] == ["block"] * 8 + ["allow"] * 8 + ["block"]


def test_one_label_or_none(spark):
    one = urls.train(spark.createDataFrame([("http://x", 1)], "url string, bad int"))
    none = urls.train(spark.createDataFrame([], "url string, bad int"))
    assert [judged(spark, ["http://y"], *model)[0][3] for model in (one, none)] == ["block", "allow"]
    assert judged(spark, []) == []
