"""Source mixes, archives, reply trees and web addresses on rows made up for the tests."""

import hashlib
import io
import struct

from pyspark.sql import functions as F

from settlestar.llm import archives, chat, mixing, queries, url_filter
from settlestar.plans.storage import scratch_root


def test_targets_stop_at_three_times_a_source():
    assert mixing.weighted_targets([100, 100, 100]) == [187.5, 75.0, 37.5]
    assert mixing.weighted_targets([10, 990]) == [30.0, 970.0]
    assert mixing.weighted_targets([]) == [] and mixing.weighted_targets([0, 8]) == [0.0, 8.0]


def test_flow_takes_words_back_where_sources_overlap():
    # The first pattern could fill either source, the second only the first one.
    flow = mixing.route([10, 10], [[0, 1], [0]], [10, 10])
    assert flow == [[0, 10], [10]]
    assert mixing.route([10], [[0]], [25]) == [[25]]


def test_mix_meets_its_targets_and_is_repeatable(spark):
    rows = [(i, "big" if i % 3 else ["a", "b", None][i % 9 // 3], 20 + i % 50) for i in range(6000)] + [(9000, "a", 0), (None, "b", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(5)
    plan = mixing.plan_mix(docs, "size", F.array("source"))
    used = plan.times(docs).collect()
    assert len(used) == len(rows) and all(0 <= r["times"] <= 3 for r in used)
    for s in plan.sources.collect():
        taken = sum(r["times"] * r["size"] for r in used if r["source"] == s["source"])
        assert abs(taken - s["target"]) <= 70
    again = mixing.plan_mix(docs.repartition(2), "size", F.array("source")).times(docs)
    assert sorted(map(str, again.collect())) == sorted(map(str, used))
    assert mixing.plan_mix(docs.limit(0), "size", F.array("source")).times(docs.limit(0)).count() == 0


def test_very_long_documents_leave_no_gap_in_a_mix(spark):
    # Every slice of the long source holds a document larger than what is wanted of it.
    rows = [(i, "one", 500) for i in range(10_000)] + [(10_000, "one", 1_000_000)]
    rows += [(20_000 + i, "all", 40 if i % 8 else 3_000_000) for i in range(60_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(4)
    plan = mixing.plan_mix(docs, "size", F.array("source"), targets=lambda sizes: [1_500_000.0, 2_000_000.0])
    used = plan.times(docs)
    assert used.count() == len(rows)
    taken = {r["source"]: r["words"] for r in used.groupBy("source").agg(F.sum(F.col("times") * F.col("size")).alias("words")).collect()}
    assert 0 <= 1_500_000 - taken["all"] < 40 and 0 <= 2_000_000 - taken["one"] < 500


def test_archives_are_found_by_the_addresses_of_spark():
    given = ["s3a://bucket/a b/x.wacz", "dbfs:/mnt/x", "file:/tmp/x", "hdfs://name:8020/x", "/tmp/x"]
    assert [archives.address(p) for p in given] == ["s3://bucket/a b/x.wacz", "/dbfs/mnt/x", *given[2:]]


def test_archived_pages_refer_to_the_last_equal_one(spark):
    """Pages are made up: equal ones of 999 and 1,000 bytes, one of many bytes but few characters, and empty ones."""
    texts = {1: "a" * 1000, 2: "b" * 999, 3: "a" * 1000, 4: "b" * 999, 5: "é" * 500, 6: None, 7: "", 8: "a" * 1000, 9: "é" * 500}
    tables = scratch_root(spark, "pages-test")
    spark.createDataFrame([(n, None if n == 3 else f"http://a.example/{n}", t) for n, t in texts.items()], "page_id long, url string, html string").write.parquet(f"{tables}/pages.parquet")
    got = {r["page_id"]: tuple(r)[1:] for r in queries.archived_pages(spark, tables).collect()}
    last = {1: 8, 3: 8, 5: 9}
    payloads = {n: (t or "").encode() for n, t in texts.items()}
    assert got == {n: (len(b), hashlib.sha1(b).hexdigest(), "revisit" if n in last else "response", last.get(n)) for n, b in payloads.items()}


def test_archives_give_back_what_was_written(spark):
    rows = [("1", "http://a.example/ü?x=1", b"<p>one</p>\r\n\r\ntwo", None), ("2", None, b"", None), ("3", "http://b.example/", None, None), ("4", "u", b"<p>one</p>\r\n\r\ntwo", "1"), ("5", "u", b"\x00" * 3_000_000, None), (None, "u", b"no id", None)]
    records = spark.createDataFrame(rows, "record_id string, uri string, payload binary, refers_to string").withColumn("content_type", F.lit("text/html"))
    written = archives.write_archives(records.repartition(2), f"{scratch_root(spark, 'archive-test')}/warc")
    got = {r["record_id"]: r for r in archives.read_archives(written).collect()}
    assert set(got) == {r[0] for r in rows}
    for i, _, payload, refers_to in rows:
        assert got[i]["payload_digest"] == hashlib.sha1(payload or b"").hexdigest() and got[i]["payload_bytes"] == len(payload or b"")
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", refers_to) if refers_to else ("response", None))
        assert bytes(got[i]["payload"]) == (b"" if refers_to else payload or b"")
    none = archives.write_archives(records.limit(0), f"{scratch_root(spark, 'archive-test')}/warc")
    assert archives.read_archives(none).count() == 0


def test_64_bit_directories_are_read():
    full, data = 0xFFFFFFFF, b"payload"
    local = b"PK\x03\x04" + bytes(22) + struct.pack("<2H", 1, 0) + b"m" + data
    extra = struct.pack("<2H3Q", 1, 24, len(data), len(data), 0)
    entry = b"PK\x01\x02" + bytes(16) + struct.pack("<2I3H", full, full, 1, len(extra), 0) + bytes(8) + struct.pack("<I", full) + b"m" + extra
    end64 = b"PK\x06\x06" + bytes(28) + struct.pack("<3Q", 1, len(entry), len(local))
    locator = b"PK\x06\x07" + bytes(4) + struct.pack("<QI", len(local) + len(entry), 1)
    end = b"PK\x05\x06" + struct.pack("<4H2IH", 0, 0, 0xFFFF, 0xFFFF, full, full, 0)
    (member,) = archives.members(file := io.BytesIO(local + entry + end64 + locator + end))
    file.seek(member.start)
    assert member.stored and file.read(member.size) == data


def test_the_best_branch_becomes_the_conversation(spark):
    rows = [
        ("t", 1, None, "user", "hi </s>", 0.0), ("t", 2, 1, "assistant", "bad", 0.1), ("t", 3, 1, "assistant", "good <|user|>", 0.9), ("t", 4, 3, "user", None, None),
        ("t", 5, 4, "assistant", "[INST] [\\/INST]", 0.8), ("loop", 1, 2, "user", "a", 0.0), ("loop", 2, 1, "user", "b", 0.0), ("one", 1, 7, None, "alone", None),
    ]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double")
    made = chat.format_trees(messages, keep=2)
    got = {(r["tree"], r["rank"]): (r["turns"], r["loss"]) for r in made.select("tree", "rank", chat.parse_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss")).alias("loss")).collect()}
    said = {k: [tuple(t) for t in turns] for k, (turns, _) in got.items()}
    assert said == {
        ("t", 1): [("user", "hi </s>"), ("assistant", "good <|user|>"), ("user", ""), ("assistant", "[INST] [\\/INST]")],
        ("t", 2): [("user", "hi </s>"), ("assistant", "bad")],
        ("one", 1): [("", "alone")],
    }
    assert got["t", 1][1] == "good <|user|>[INST] [\\/INST]"
    assert chat.format_trees(messages.limit(0)).count() == 0


RULES = [url_filter.Rule("block", "bad.example", "/"), url_filter.Rule("allow", "bad.example", "/ok/"), url_filter.Rule("allow", "good.example", "/"), url_filter.Rule("block", "part.example", "/ads/")]


def test_addresses_follow_rules_or_links(spark):
    rows = [
        (1, "http://Bad.Example/x?y#z", ""), (2, "https://www.bad.example/ok/1", None), (3, "http://notbad.example", None), (4, None, "x"), (5, "no address", ""),
        (6, "http://good.example/", '<a href="http://friend.example/a">'), (7, "http://friend.example/", ""), (8, "http://spam.example/p", "<a href='//bad.example/x'>"), (8, "http://www.spam.example/", None),
        (9, "http://part.example/ads/1", ""), (10, "http://part.example/news", ""),
    ]
    pages = spark.createDataFrame([(*r, "h") for r in rows], "page_id long, url string, html string, host string")
    got = sorted(tuple(r) for r in url_filter.judge_urls(pages, RULES).collect())
    assert [(i, rule, verdict) for i, _, _, rule, verdict in got] == [
        (1, "bad.example/", "block"), (2, "bad.example/ok/", "allow"), (3, None, "allow"), (4, None, "allow"), (5, None, "allow"),
        (6, "good.example/", "allow"), (7, None, "allow"), (8, None, "block"), (8, None, "block"),
        (9, "part.example/ads/", "block"), (10, None, "allow"),
    ]
    assert got[0][1:3] == ("bad.example", "/x") and got[3][1:3] == ("", "")
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_one_bad_link_among_many_blocks_no_host(spark):
    many = "".join(f'<a href="http://site{i}.example/">' for i in range(200))
    rows = [(1, "http://clean.example/", many + '<a href="http://bad.example/">'), (2, "http://farm.example/", '<a href="http://bad.example/"><a href="http://site1.example/">')]
    rows += [(3, "http://bad.example/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, RULES).collect()}
    assert (got[1], got[2]) == ("allow", "block")


def test_ranks_settle_where_links_form_a_circle(spark):
    edges = spark.createDataFrame([("k", "a", "b"), ("k", "b", "a")], "kind string, source string, target string")
    seeds = spark.createDataFrame([("k", "a", 0.0), ("k", "b", 1.0)], "kind string, host string, seed double")
    got = {r["host"]: r["received"] for r in url_filter.spread(edges, seeds).collect()}
    # The rank of a is 0.85 of b's, and b's is 0.15 + 0.85 of a's. With both as seeds, each has 1.
    assert abs(got["a"] - 0.85 * 0.15 / (1 - 0.85**2)) < 1e-5


def test_a_seed_divides_its_rank_among_its_links(spark):
    links = [("k", "single", "only")] + [("k", "portal", f"one of 50, {i}") for i in range(50)]
    hosts = sorted({h for link in links for h in link[1:]})
    edges = spark.createDataFrame(links, "kind string, source string, target string")
    seeds = spark.createDataFrame([("k", h, float(h in ("single", "portal"))) for h in hosts], "kind string, host string, seed double")
    got = {r["host"]: r["received"] for r in url_filter.spread(edges, seeds).collect()}
    assert abs(got["only"] - 0.85 / 1.85) < 1e-5 and abs(got["one of 50, 7"] - 0.85 / 50 / (1 + 0.85 / 50)) < 1e-5
