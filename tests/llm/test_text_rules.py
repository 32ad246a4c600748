"""Quality measures, personal data, credentials, source mix and URL rules against plain versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.llm import credentials, personal_data, url_rules
from shoplens.llm.spans import listed
from shoplens.llm.trigrams import required
from tests.llm import plain


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select("doc_id", *columns).collect()), key=repr)


def test_context_reveals_unseen_identifiers(spark):
    # Invented numbers: the last has no valid check digit, but stands where card numbers stand.
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "4222222222222220", "5105105105105100", "6011111111111117"]
    texts = [f"please charge {c} today" for c in cards for _ in range(2)] + ["please charge 4111111111111112 today", "version 20240101 released"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.s for r in personal_data.find_personal_data(docs).select("doc_id", listed(F.col("spans")).alias("s")).collect()}
    assert found[12] == "id:14:30" and found[13] == "" and found[0] == "card:14:30"
    masked = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert masked[12] == "please charge [ID] today" and masked[0] == "please charge [CARD] today" and masked[13] == texts[13]


def test_context_reveals_identifiers_of_another_shape(spark):
    # Invented numbers and addresses: the last of each context looks like none of the checked kinds.
    texts = [f"call +1-555-010-{n} now" for n in range(1000, 1012)] + [f"Mail {w}@example.org or" for w in "ann bob cyd dan eve fay".split()]
    texts += ["call 555-123-4567 today", "call (017) 555-7713", "mail 20031207 please", "build 20240101 released"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()]
    assert masked[-4:] == ["call [ID] today", "call [ID]", "mail [ID] please", "build 20240101 released"]


def test_trigram_queries_of_patterns():
    assert required("AKIA[A-Z0-9]+") == ["akia"]
    assert required("[0-9a-f]{32,}") == []
    assert required("(?i:(password|api_?key))=") == ["api_key=", "apikey=", "password="]
    assert required("x?abc(d|e)*") == ["abc", "xabc"]


def test_url_rules(spark):
    urls = ["http://a.example.org/es/1", "https://EXAMPLE.org/en/12?x", "http://example.org", "http://org/", "x://notorg/", "http://b.com/fr/#t", None, "",
            "no scheme", "http://b.com/de/9", "http://example.org.com/fr/", "a://b://c.org/p", "http://.org/", "http://org./", "x\ny://é.org/?q"]
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls * 3)], "page_id long, url string, host string")
    table = spark.createDataFrame(rules, url_rules.RULE_SCHEMA)
    found = {r.page_id: (r.host, r.path, r["rule"], r.verdict) for r in url_rules.judge_urls(pages, table).collect()}
    assert found == {i: plain.url_verdict(u, rules) for i, u in enumerate(urls * 3)}
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, table.limit(0)).collect()} == {"allow"}
