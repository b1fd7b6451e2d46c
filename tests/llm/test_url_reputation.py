"""Reputation of hosts without labelled pages; all hosts and labels are made up for the tests."""

from __future__ import annotations

from aerolog.llm.url_reputation import domain_of, judge_urls, suffix_of


def test_hosts_without_labels_take_the_estimate_of_their_domain(spark):
    outcomes = [(f"{h}.spam.net", False) for h in "abc" for _ in range(40)] + [(f"{h}.fine.net", True) for h in "abc" for _ in range(40)]
    outcomes += [("a.once.net", False), ("good.org", True), ("good.org", True)]
    want = {"new.spam.net": "block", "a.spam.net": "block", "new.fine.net": "allow", "new.once.net": "allow", "unknown.net": "allow", "unknown.example": "allow"}
    pages = spark.createDataFrame([(f"http://{h}/1",) for h in want], "url string")
    got = judge_urls(pages, spark.createDataFrame(outcomes, "host string, good boolean"), []).collect()
    assert {r["host"]: r["verdict"] for r in got} == want


def test_a_few_poor_pages_do_not_block_the_rest_of_the_web(spark):
    pages = spark.createDataFrame([("http://unknown.example/1",), ("no address",)], "url string")
    outcomes = spark.createDataFrame([("spam.net", False)] * 2, "host string, good boolean")
    assert {r["verdict"] for r in judge_urls(pages, outcomes, []).collect()} == {"allow"}


def test_ports_and_ip_addresses_are_no_domains(spark):
    want = {
        "a.b.com": ("b.com", "com"), "a.b.co.uk": ("b.co.uk", "co.uk"), "a.b.com:8080": ("b.com", "com"), "b.co.uk:": ("b.co.uk", "co.uk"), "localhost:80": ("localhost", "localhost"),
        "10.0.0.1": ("10.0.0.1", "10.0.0.1"), "10.0.0.1:81": ("10.0.0.1", "10.0.0.1"), "[::1]:80": ("[::1]", "[::1]"), "": ("", ""),
    }
    hosts = spark.createDataFrame([(h,) for h in want], "host string")
    assert {r[0]: (r[1], r[2]) for r in hosts.select("host", domain_of(hosts.host), suffix_of(hosts.host)).collect()} == want
