"""The corpus operators against brute-force versions and exact round trips, on
small rows made up for the tests: nulls, empty texts, ties and repeated rows."""

import hashlib
import os
import random
import re
import time
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from moodline.llm import (byte_bpe, decontamination, host_reputation, personal_data, quality_cascade,
                          quotation_threads, secret_scan, sharding, simhash, warc_packages)


def texts(n: int, words=("the", "and", "of", "ion", "qu", "x"), seed=1) -> list[str | None]:
    rnd = random.Random(seed)
    made = [" ".join(rnd.choice(words) for _ in range(rnd.randint(0, 40))) for _ in range(n)]
    return [None, "", " \n", *made, *made[:5], made[0]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(texts(80))]
    return spark.createDataFrame(rows, "doc_id long, text string, fp string").cache()


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_simhash_components_equal_all_pairs(docs, crowded):
    got = {r.doc_id: (r.fp, r.component_id) for r in simhash.near_duplicates(docs, crowded=crowded).collect()}
    fp = np.array([got[i][0] for i in range(len(got))]).view(np.uint64)
    label = np.arange(len(fp))
    for _ in fp:
        label = np.array([label[np.bitwise_count(fp ^ f) <= 3].min() for f in fp])
    assert [got[i][1] for i in range(len(got))] == label.tolist()
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_passages_equal_edit_distance():
    def distance(item, text):
        row = [0] * (len(text) + 1)
        for a in item:
            new = [row[0] + 1]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    rnd = random.Random(4)
    items = [(i, t) for i, t in enumerate(texts(12, seed=2)) if t and len(t) >= 8]
    index = decontamination.passage_index(items)
    found = texts(20, seed=3)
    for _, item in items:
        edited = list(item)
        for _ in range(len(item) // 11):
            edited[rnd.randrange(len(edited))] = rnd.choice(["", "z", "zz"])
        found.append("before " + "".join(edited) + " after")
    got = {(r[0], r[1]) for r in decontamination.find_passages(found, index)}
    want = {(r, i) for r, t in enumerate(found) for n, i in enumerate(index.ids)
            if distance(dict(items)[i], t or "") <= index.edits[n]}
    assert got == want and want


def test_quality_measures_equal_counting(docs):
    text = F.col("text")
    words = quality_cascade.words(text)
    rows = docs.select("text", F.size(words).alias("n"), quality_cascade.word_chars(text).alias("chars"),
                       quality_cascade.repeated_words(words).alias("repeated")).collect()
    for r in rows:
        found = (r.text or "").split()
        runs = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
        inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
        assert (r.n, r.chars, r.repeated) == (len(found), sum(map(len, found)), len(inside))


def test_rule_order_never_changes_the_verdict(docs):
    rules = list(quality_cascade.RULES.values())
    words = quality_cascade.words(F.col("text"))
    one, other = (quality_cascade.passes(F.col("text"), words, r) for r in (rules, rules[::-1]))
    assert docs.where(one != other).count() == 0
    assert quality_cascade.keep_good_text(docs).columns == docs.columns


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN[4:], mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(2)
    rows = [None, "", "a" * 9000, "x 　 z\t\n q", "日本語😀 ñandú", "<|endoftext|> it's"] + [
        "".join(rnd.choice("aAbé 1 ,\n ñ'st") for _ in range(rnd.randint(1, 400))) for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    coded = byte_bpe.encode_documents(df, path)
    for i, ids, back in coded.select("*", byte_bpe.decode(F.col("token_ids"), ranks)).collect():
        assert ids == library.encode_ordinary(rows[i] or "")
        assert bytes(back) == (rows[i] or "").encode()


def test_personal_data_patterns_equal_plain_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rnd = random.Random(3)
    for _ in range(20_000):
        text = "".join(rnd.choice("a@.1+ -2_é@.") for _ in range(rnd.randint(0, 30)))
        got = personal_data.pattern_spans(text)
        assert [s[:2] for s in got if s[2] == "email"] == [m.span() for m in email.finditer(text)]
        assert [s[:2] for s in got if s[2] == "ip"] == [
            m.span() for m in address.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]


def test_random_field_adds_spans_and_keeps_those_of_patterns():
    # Made-up personal data; the second card number fails its check digit.
    known = ["mail ann.b@mail.example.com now", "call +1 (377) 555-0271 now", "at 10.20.30.40 now",
             "card 4242424242424242 now", "card 4242424242424241 now", "version 3 of 2024 here"] * 5
    weights = personal_data.train(known)
    base, spans = personal_data.find_spans("pay 4242.4242.4242.4242 or ann.b@mail.example.com", weights)
    assert [k for *_, k in base] == ["email"] and set(spans) - set(base) == {(4, 23, "card")}
    assert personal_data.find_spans("pay 4242424242424241 now", weights) == ([], [])
    assert personal_data.find_spans("version 3 of 2024", weights) == ([], [])


def test_random_field_learns_from_the_ends_of_long_texts(spark):
    # Made-up texts whose only numbers come late.
    texts = [("x " * 60_000 + "card 4242424242424242 now",), (None,), ("",)]
    seen = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(personal_data, "train", seen.extend)
        personal_data.learn(spark.createDataFrame(texts, "text string"))
    assert len(seen) == 1 and "4242424242424242" in seen[0]


def test_secrets_equal_searching_everywhere():
    # Made-up credentials.
    parts = ["password", "Secret", "token", "API_KEY", " ", "=", ":", '"', "AKIA", "ABC123XYZ", "0123456789ab",
             "deadbeef", "é", "ghp_", "eyJ", ".", "toke", "n", "ſecret"]
    rnd = random.Random(3)
    made = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 20))) for _ in range(5000)] + [None, ""]
    for text, got in zip(made, secret_scan.find_secrets(pa.array(made))):
        want = [(m.start(), n, m.end(), r.kind) for n, r in enumerate(secret_scan.RULES)
                for m in re.finditer(r.pattern, text or "") if r.check(m)]
        assert got == [(a, b, k) for a, _, b, k in sorted(want)]
    assert secret_scan.trigram_query(r"[0-9a-f]{24,}") is None


def test_cuts_equal_those_over_all_groups(spark, docs):
    rnd = random.Random(1)
    groups = sorted((hashlib.sha256(str(i).encode()).hexdigest(), rnd.choice([8, 50, 5000])) for i in range(300))
    sizes = [s for _, s in groups]
    capacity = sharding.smallest_capacity(sizes, 5)
    want = [groups[i][0] for i in sharding.fill([0, *accumulate(sizes)], capacity)]
    assert sharding.minimax_cuts(spark.createDataFrame(groups, "key string, size long"), 5, digits=1) == want
    placed = sharding.assign_shards(docs, 3).toPandas()
    assert len(placed) == docs.count() and placed.groupby("text_crc32").shard.nunique().max() == 1
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard").slot)
    assert sharding.assign_shards(docs.limit(0)).count() == 0


@pytest.mark.parametrize("share", [1 / 3, 0.03])
def test_large_groups_leave_the_other_ranges_whole(spark, monkeypatch, share):
    sizes = [100] * 20_000
    sizes[7] = round(sum(sizes) * share / (1 - share))
    groups = sorted((hashlib.sha256(str(i).encode()).hexdigest(), s) for i, s in enumerate(sizes))
    sizes = [s for _, s in groups]
    want = [groups[i][0] for i in sharding.fill([0, *accumulate(sizes)], sharding.smallest_capacity(sizes, 24))]
    seen, find = [], sharding._open_ranges
    monkeypatch.setattr(sharding, "_open_ranges", lambda s, *rest: seen.append(len(s)) or find(s, *rest))
    assert sharding.minimax_cuts(spark.createDataFrame(groups, "key string, size long"), digits=2) == want
    assert max(seen) < 5000


def test_longest_rule_and_low_bound_decide(spark):
    pages = spark.createDataFrame(enumerate(
        ["http://A.example.com/en/1?q", "https://www.example.com/en/1", "http://x.net/fr/", "http://bad.org/a", "no url", None,
         "http://new.org"]), "page_id long, url string")
    labelled = spark.createDataFrame([("bad.org", 1)] * 40 + [("good.com", 0)] * 40 + [(None, 1)], "host string, bad int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_reputation.judge_urls(pages, labelled).collect()}
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[1][2:] == ("www.example.com/en/", "allow") and got[2][2:] == ("net/fr/", "block")
    assert got[3][2:] == (None, "block") and got[6][2:] == (None, "allow")
    assert got[4] == got[5] == ("", "", None, "allow")


def test_hosts_without_labels_borrow_from_domain_and_suffix(spark):
    hosts = ["new.bad.org", "new.good.org", "other.org", "new.spam", "new.else"]
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    labelled = spark.createDataFrame(
        [("www.bad.org", 1), ("a.good.org", 0)] * 40 + [(f"{i}.spam", 1) for i in range(20)] * 5
        + [(f"{i}.com", 0) for i in range(40)], "host string, bad int")
    got = {r.host: r for r in host_reputation.judge_urls(pages, labelled).collect()}
    assert [got[h].verdict for h in hosts] == ["block", "allow", "allow", "block", "allow"]
    assert got["new.good.org"].bad_share < 0.1 < got["new.else"].bad_share < 0.5


def test_archived_pages_come_back(spark, scratch):
    long = "<p>é</p>" * 40
    rows = [(3, "http://a/ b", long), (1, None, long), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", "")]
    packages = warc_packages.write_packages(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch)
    got = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest)
           for r in warc_packages.read_records(packages).collect()}
    assert got == {(i, "revisit" if i == 3 else "response", 1 if i == 3 else None, len((h or "").encode()),
                    hashlib.sha256((h or "").encode()).hexdigest()) for i, _, h in rows}
    path = packages.where("records > 0").first().path
    assert all(h["WARC-Record-ID"] == "<urn:page:1>" for h, _ in warc_packages.read_package(path, {1}))


def test_quotes_order_a_conversation(spark):
    # Made-up messages.
    rows = [(1, "Shall we meet on Monday?"), (2, "> Shall we  meet on monday?\nYes, at noon."),
            (3, "> > Shall we meet on Monday?\n> Yes, at noon.\nFine."), (4, "Another matter."), (5, None)]
    out = quotation_threads.build_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert [tuple(r)[:4] for r in out] == [(1, 1, None, 0), (2, 1, 1, 1), (3, 1, 2, 2), (4, 4, None, 0), (5, 5, None, 0)]
    assert [r.text for r in out][1:3] == ["Yes, at noon.", "Fine."]


def test_context_tells_equal_quoted_texts_apart(spark):
    # Made-up messages: two conversations with the same answer, then replies that quote it.
    rows = [(1, "Shall we meet on Monday?"), (2, "> Shall we meet on Monday?\nYes, please."),
            (3, "Shall I bring tea?"), (4, "> Shall I bring tea?\nYes, please."),
            (5, "> > Shall we meet on Monday?\n> Yes, please.\nAt noon."), (6, "> Yes, please.\nGreen or black?"),
            (7, "Hello,\nthe room is taken.\nRegards"), (8, "Hello,\nthe hall is free.\nRegards"),
            (9, "> the room is taken.\n> Regards\nA pity."), (10, "> > Shall I bring tea?\n> No such words.\nOh."),
            (11, "Yes, please.")]
    for tasks in (1, 8):
        out = quotation_threads.link_quotes(spark.createDataFrame(rows, "message_id long, text string").repartition(tasks))
        assert dict(map(tuple, out.collect())) == {2: 1, 4: 3, 5: 2, 6: 4, 9: 7, 10: 3}


def test_latest_author_equals_search_over_all(spark):
    rnd = random.Random(6)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), rnd.randrange(300), rnd.random() < 0.3) for _ in range(600)]
    keys = spark.createDataFrame(rows, "hash long, message_id long, written boolean")
    with pytest.MonkeyPatch.context() as patch:
        # Many small tasks, so that a hash spans several.
        split = type(keys).repartitionByRange
        patch.setattr(type(keys), "repartitionByRange", lambda self, *by: split(self, 16, *by))
        got = sorted(map(tuple, quotation_threads._latest_authors(keys).select("hash", "message_id", "author").collect()))
    want = [(h, m, max((a for k, a, w in rows if w and k == h and a < m), default=None)) for h, m, w in rows if not w]
    assert got == sorted(r for r in want if r[2] is not None)


def test_part_of_an_item_is_found_with_the_item():
    rnd = random.Random(9)
    items = [(i, " ".join("".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(50))) for i in range(3)]
    index = decontamination.passage_index(items)
    half = items[1][1][40:190]
    edited = half[:60] + "zz" + half[60:]
    found = decontamination.find_passages(["clean words only " * 20, f"before {half} after", edited, items[2][1]], index)
    assert {(r, i) for r, i, *_ in found} == {(1, 1), (2, 1), (3, 2)}
    assert [x for x in found if x[0] == 3] == [(3, 2, 0, len(items[2][1]), 0)]


def test_rows_that_share_an_id_lose_no_text(spark):
    a, b = "one two three four five six", "quite another text with other words in it"
    rows = [(1, a, "x"), (5, a, "x"), (5, b, "x"), (7, b, "y"), (7, b, "z"), (None, a, "x"), (None, "alone here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = simhash.keep_one_of_each_group(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "alone here"), (1, a), (5, b)]
    same = simhash.keep_one_of_each_group(spark, docs.where("source <> 'x'"), "").collect()
    assert [(r.doc_id, r.text) for r in same] == [(7, b)]


def test_domains_below_long_suffixes_and_ports(spark):
    hosts = ["fresh.co.uk", "new.bad.co.uk", "bad.org:8080", "good.org:80"]
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    labelled = spark.createDataFrame([("www.bad.co.uk", 1), ("bad.org", 1), ("good.org", 0)] * 40 + [
        (f"{i}.co.uk", 0) for i in range(9)], "host string, bad int")
    got = {r.host: r.verdict for r in host_reputation.judge_urls(pages, labelled).collect()}
    assert [got[h] for h in hosts] == ["allow", "block", "block", "allow"]


def test_repeated_token_starts_are_searched_in_linear_time():
    made = "eyJ" * 100_000
    start = time.process_time()
    assert list(secret_scan.find_secrets(pa.array([made]))) == [[]]
    assert time.process_time() - start < 5
