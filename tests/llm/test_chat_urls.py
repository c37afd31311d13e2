"""Chat formatting as an exact round trip; URL verdicts against a plain version and held-out accuracy."""

from __future__ import annotations

from pyspark.sql import functions as F

from tableclean.llm import chat, url_filter
from tableclean.llm.jobs import URL_RULES

EVENTS = "conv_id long, turn long, seq long, event string, role string, text string, segments string"


def test_chat_round_trip(spark):
    # Chat turns made up for the test, with texts that look like the template's own markup.
    log = [
        (1, 0, 1, "message", "user", "a </turn>\n<turn>assistant<text> &lt; \\ &amp;"),
        (1, 1, 2, "message", "assistant", "draft"), (1, 1, 3, "regenerate", "assistant", "Hel"),
        (1, 1, 5, "delta", "assistant", "</turn>"), (1, 1, 4, "delta", "assistant", "lo "),
        (2, 0, 1, "delta", None, "no opening"), (2, 1, 1, "message", "user", None), (2, 1, 2, "edit", "user", "é\n"),
        (3, None, None, "message", "assistant", ""), (4, 0, 1, "message", "user", "same"), (4, 0, 1, "message", "user", "same"),
    ] + [(5, t, t, "message", "assistant" if t % 2 else "user", f"t{t}") for t in range(1000)]
    chats = chat.format_chats(spark.createDataFrame([(*r, "clash") for r in log], EVENTS)).cache()
    read = {r.conv_id: [tuple(t) for t in r.turns]
            for r in chats.select("conv_id", chat.parse_chat(F.col("formatted")).alias("turns")).collect()}
    assert read == {
        1: [("user", log[0][5]), ("assistant", "Hello </turn>")], 2: [("", "no opening"), ("user", "é\n")],
        3: [("assistant", "")], 4: [("user", "same")] * 2,
        5: [("assistant" if t % 2 else "user", f"t{t}") for t in range(1000)]}
    digest = {r.conv_id: r for r in chat.chat_digests(chats).collect()}
    assert digest[1].n_turns == 2 and digest[1].loss_chars == len("Hello </turn>") and digest[2].loss_chars == 0
    assert chat.format_chats(spark.createDataFrame([], EVENTS)).count() == 0


def plain_verdict(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in URL_RULES
            if ("." + host).endswith("." + r.pattern.split("/", 1)[0]) and path.startswith("/" + r.pattern.split("/", 1)[1])]
    best = max(fits, key=lambda r: len(r.pattern), default=None)
    return host, path, best.pattern if best else None, best.verdict if best else None


def test_url_rules(spark):
    urls = [None, "", "no scheme.com/", "https://Example.COM/en/x?q=/es/", "http://a.www.example.com/en/", "ftp://x.net",
            "https://x.net/es/1#a", "https://notexample.com/en/", "https://x.net?x=/es/", "://", "https://b.org/" + "y" * 20_000,
            "https://x.net/fr/a\nb", "https://x.net/es/1#a"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, URL_RULES).collect()}
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain_verdict(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0), URL_RULES).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}


def test_url_model_learns(spark):
    hosts = [("shop", "block"), ("news", "allow")]
    rows = [(f"{kind}{i}.org", f"/{kind}/{i}", verdict, i % 4 == 0) for i in range(200) for kind, verdict in hosts]
    table = spark.createDataFrame(rows, "host string, path string, verdict string, held_out boolean")
    pages = table.where("held_out").select(F.concat(F.lit("https://"), "host", "path").alias("url"), F.col("verdict").alias("truth"))
    judged = url_filter.judge_urls(pages, [], table.where("NOT held_out"))
    assert judged.where("verdict = truth").count() >= 0.95 * pages.count()
