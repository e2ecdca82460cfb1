"""URL verdicts and quotation links on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from limnos.llm import quotation_links, url_filter


def test_longest_rule_and_list_decide(spark):
    urls = {
        "https://a.net/x": ("net/", "block"),
        "http://www.example.NET/en/1?q": ("example.net/en/", "allow"),
        "http://example.com/de/": ("example.com/de/", "block"),
        "http://big-casino.example.com/en/": (None, "block"),
        "http://casinos.example.com/en/": (None, "allow"),
        "http://notexample.com/de/": (None, "allow"),
        "no address": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("Big-Casino.example.com",), ("big-casino.example.com",), ("www.example.net",), ("elsewhere.example.org",), ("",), (None,)], "host string")
    found = url_filter.judge_urls(pages, listed).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == list(urls.values())
    assert (found[1].host, found[1].path, found[7].host, found[7].path) == ("www.example.net", "/en/1", "", "")
    assert url_filter.judge_urls(pages.limit(0), listed).count() == 0
    assert url_filter.judge_urls(pages, listed.limit(0)).where("rule IS NULL AND verdict = 'block'").count() == 0


def test_cascades_are_exact_for_all_keys(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 8)
    monkeypatch.setattr(url_filter, "PART_KEYS", 1000)
    keys = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    numbers = keys.select("key", *url_filter._probe_numbers(F.col("key"))).toPandas()
    member = sum(url_filter.is_member(c, numbers.a.to_numpy(), numbers.b.to_numpy()) for c in url_filter.build_cascades(keys, keys.where("int(key) % 3 = 0")))
    assert (member == (numbers.key.astype(int) % 3 == 0)).all()


def test_replies_follow_their_quotes(spark):
    # Invented messages.
    rows = [
        (1, 0, "a", "Where is the station?\nI am late."),
        (1, 1, "b", "They wrote:\n> Where is the station?\nNext to the bridge."),
        (1, 2, "c", "> I am late.\nRun!"),
        (1, 3, "a", "B wrote:\n>> Where is the station?\n> next to  the bridge.\nThanks."),
        (1, 4, "d", "> never written\nNew topic: none"),
        (1, 4, "d", "> never written\nNew topic: none"),
        (1, 5, "d", None),
        (None, 0, "x", "> Run!\nLost"),
    ]
    found = quotation_links.link_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {(r.conv_id, r.turn): (r.reply_to, r.root, r.depth, r.text) for r in found.collect()}
    assert got == {
        (1, 0): (None, 0, 0, "Where is the station?\nI am late."),
        (1, 1): (0, 0, 1, "Next to the bridge."),
        (1, 2): (0, 0, 1, "Run!"),
        (1, 3): (1, 0, 2, "Thanks."),
        (1, 4): (None, 4, 0, "> never written\nNew topic: none"),
        (1, 5): (None, 5, 0, None),
        (None, 0): (None, 0, 0, "> Run!\nLost"),
    }


def test_replies_follow_quotes_that_are_wrapped_anew(spark):
    # Invented messages.
    first = "The train to the coast leaves at nine from the old station,\nso please be there a little earlier\nand bring the tickets."
    rows = [
        (1, 0, "a", first),
        (1, 1, "b", "Is there a place to eat near the old station, or should we take something along?"),
        (1, 2, "c", "> The train to the coast leaves at\n> nine from the old station, so please be there a\n> little earlier and bring the tickets.\nI will."),
        (1, 3, "a", ">> The train to the coast\n>> leaves at nine from\n> I\n> will.\nGood."),
    ]
    found = quotation_links.link_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.turn: r.reply_to for r in found.collect()} == {0: None, 1: None, 2: 0, 3: 2}


def test_marked_text_that_nobody_wrote_stays(spark):
    # Invented messages.
    prompt = "Type this in the interpreter:\n>>> print(1)\n1\nThat is all."
    book = "As it says there:\n> Two things fill the mind with ever new wonder.\nWho knows the rest?"
    reply = "He wrote:\n> As it says there:\n> > Two things fill the mind with\n> > ever new wonder.\n> Who knows the rest?\nI do."
    rows = [(1, 0, "a", prompt), (1, 1, "b", book), (1, 2, "c", reply), (2, 0, "a", "Sent:\n>> Two things fill the mind with ever new wonder.")]
    found = quotation_links.link_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {(r.conv_id, r.turn): (r.reply_to, r.text) for r in found.collect()} == {
        (1, 0): (None, prompt), (1, 1): (None, book), (1, 2): (1, "I do."), (2, 0): (None, rows[3][3])
    }


def test_a_phrase_in_every_turn_links_to_the_turn_before(spark):
    # Invented messages.
    rows = spark.range(3000).selectExpr("'c' AS conv_id", "id AS turn", "'a' AS role", "'> the same old words again\nthe same old words again' AS text")
    found = quotation_links.link_replies(rows)
    assert found.where("reply_to = turn - 1 AND depth = turn AND root = 0 AND text = 'the same old words again'").count() == 2999
    assert quotation_links.link_replies(rows.limit(0)).isEmpty()
