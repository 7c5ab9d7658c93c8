"""Hard negatives, URL filters and phrases against brute force on small made-up rows, odd ones included."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimloom.llm.collocations import mine_phrases, sort_partitions
from dimloom.llm.hard_negatives import mine_hard_negatives, packed_scores
from dimloom.llm.jobs import URL_RULES
from dimloom.llm.url_filter import judge_urls


@pytest.mark.parametrize("most", [3, 130, 40_000, 1_000_000_000])
def test_packed_scores_are_the_inner_products(most):
    rng = np.random.default_rng(1)
    a, c = rng.integers(-most, most, (7, 5)), rng.integers(-most // 2, most, (11, 5))
    assert packed_scores(a, c).tolist() == [[sum(x * y for x, y in zip(v, w)) for w in c.tolist()] for v in a.tolist()]
    assert packed_scores(a, c[:0]).shape == (7, 0)


def expected_negatives(rows):
    known = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, v, label, _ in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for anchor, label, vector in known:
        if anchor % 10:
            continue
        scored = sorted(
            (-sum(x * y for x, y in zip(vector, other)), i, other_label) for i, other_label, other in known if i != anchor
        )
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            out += [(anchor, positive, k + 1, i, -score, -n) for k, (n, i, _) in enumerate(fit[:5])]
    return sorted(out)


def test_hard_negatives_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.uniform(-0.3, 1) for _ in range(6)], rng.randrange(3), "x") for i in range(150)]
    rows += [(i, [0.5] * 6, i % 2, "x") for i in range(150, 190)]  # many ties
    rows += [(200, None, 1, "x"), (210, [0.1, None], 1, "x"), (220, [float("nan")] * 6, 1, "x"), (230, [0.5] * 6, None, "x")]
    rows += [(240, [float("inf")] * 6, 1, "x"), (None, [0.5] * 6, 1, "x"), (250, [0.9, 0.8], 2, "x"), (260, [], 2, "x")]
    schema = "vec_id long, embedding array<double>, label int, rank string"
    vectors = spark.createDataFrame([*rows, rows[3]], schema).repartition(3)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected_negatives(rows)
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_rules_hold_for_hosts_subdomains_and_longest_path(spark):
    urls = {
        "http://x.net/es/1": ("x.net", "/es/1", "net/es/", "block"),
        "https://WWW.Example.com/en/a?b#c": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "https://m.example.com/en/a": ("m.example.com", "/en/a", "example.com/en/", "block"),
        "https://badexample.com/en/a": ("badexample.com", "/en/a", "com/", "allow"),
        "https://example.com?q=/en/": ("example.com", "", None, "allow"),
        "https://x.org/fr/": ("x.org", "/fr/", None, "allow"),
        "x.net/es/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(u, "clash", "clash") for u in urls for _ in range(2)]
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame(rows, "url string, host string, decision string")
    found = judge_urls(pages, rules)
    assert found.columns == ["url", "decision", "host", "path", "rule", "verdict"]
    assert Counter((r.url, (r.host, r.path, r.rule, r.verdict)) for r in found.collect()) == {k: 2 for k in urls.items()}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_aliases_share_decisions_and_an_allowed_one_wins(spark):
    link, redirect = '<link href="{}" rel=canonical>', '<meta http-equiv="Refresh" content="0; url={}">'
    pages = [
        (1, "http://a.test/old", link.format("http://b.test/bad/1")),
        (2, "http://m.a.test/old.html", None),  # a known address of page 1
        (3, "http://c.test/x", redirect.format("/y?z")),
        (4, "http://c.test/y/", redirect.format("http://a.test/old")),
        (5, "http://d.test/", link.format("http://b.test/bad/2")),
        (6, "http://d.test/1", link.format("http://d.test/")),
        (7, "http://e.test/good", link.format("http://d.test/1")),
        (8, "http://f.test/", "<a href='http://b.test/bad/1'>no alias</a>"),
    ]
    rules = [("b.test", "/bad/", "block"), ("e.test", "/good", "allow"), (None, "/", "block")]
    found = judge_urls(
        spark.createDataFrame(pages, "page_id int, url string, html string"),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
    )
    assert {r.page_id for r in found.collect() if r.verdict == "block"} == {1, 2, 3, 4}
    assert {r.page_id: r.rule for r in found.collect() if r.rule} == {7: "e.test/good"}


def expected_phrases(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(w)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        scored = []
        for p, a in candidates.items():
            if inside[p] < a:
                n = totals[lang]
                cuts = [(1000 * a * n // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p))]
                score, _, l, r = min(cuts)
                scored.append((-score, -a, " ".join(p), l, r, n))
        best = sorted(scored, key=lambda s: (s[0], s[1], s[2].encode()))[:top]
        out += [(lang, i + 1, p, -a, l, r, n, -s) for i, (s, a, p, l, r, n) in enumerate(best)]
    return sorted(out)


def phrase_rows():
    rng = random.Random(4)
    vocabulary = ["the", "Of", "éa", "x", "𝄞", "b-c", "über", "q1"]
    rows = []
    for i in range(120):
        words = [rng.choice(vocabulary[: 4 + i % 5]) + rng.choice(["", "", "", ",", ".\n", "\t"]) for _ in range(60)]
        if i % 3 == 0:
            words[10:10] = "one fixed passage of seven plain words".split()
        rows.append((" ".join(words), ["en", "de", None][i % 3], "clash"))
    return [*rows, (None, "en", "clash"), ("", None, "clash"), (" . \n", "fr", "clash"), ("a" * 5000, "en", "clash"), rows[0]]


@pytest.mark.parametrize("least, top", [(5, 2000), (12, 7)])
def test_phrases_match_brute_force(spark, least, top):
    rows = phrase_rows()
    docs = spark.createDataFrame(rows, "text string, lang string, words string").repartition(3)
    found = mine_phrases(docs, least=least, top=top)
    assert sorted(map(tuple, found.collect())) == expected_phrases(rows, least, top)
    assert mine_phrases(docs.limit(0)).count() == 0


def test_phrases_are_whole_when_a_task_sorts_them_in_parts(spark, monkeypatch):
    rows = phrase_rows()
    docs = spark.createDataFrame(rows, "text string, lang string, words string")
    monkeypatch.setattr("dimloom.llm.collocations._HELD", 40)
    assert sorted(map(tuple, mine_phrases(docs, least=5).collect())) == expected_phrases(rows, 5, 2000)


def test_quicksort_of_pointers_counts_leading_phrases():
    rng = np.random.default_rng(2)
    words, times = rng.integers(1, 4, (400, 4)).astype(np.uint64), rng.integers(1, 5, 400)
    words[rng.random(400) < 0.2, 3] = 0
    expected = Counter()
    for row, n in zip(words.tolist(), times.tolist()):
        for k in range(2, 5):
            if row[k - 1]:
                expected[tuple(row[:k])] += n
    found = {tuple(words[row, :k].tolist()): n for row, k, n in sort_partitions(words, times, 20, 2)}
    assert found == {p: n for p, n in expected.items() if n >= 20}


def test_frequent_pairs_may_form_no_frequent_longer_phrase(spark):
    # made-up texts: both pairs are frequent, the three words together are not
    rows = [("one two", "en", None)] * 5 + [("two three", "en", None)] * 5 + [("one two three", "en", None)]
    found = mine_phrases(spark.createDataFrame(rows, "text string, lang string, words string"), least=5)
    assert sorted(map(tuple, found.collect())) == expected_phrases(rows, 5, 2000)
