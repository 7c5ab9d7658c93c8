"""Corpus operators against brute force on small made-up rows, odd ones included."""

import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimloom.llm import (
    jobs,
    language_ppm,
    length_buckets,
    line_windows,
    quality_gam,
    rule_ledger,
    shingle_join,
    source_mix,
    stream_dedup,
    suffix_dedup,
    token_counts,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, length string, score string"


def made_up_texts():
    """Random words with copies, near copies, shared passages, blank and missing texts."""
    rng = random.Random(5)

    def some(n: int) -> str:
        return " ".join(rng.choice("ab cd éf Gh ij kl mn op qr st uv wx".split()) + rng.choice("abcxyz") for _ in range(n))

    passage, base = some(30), some(80).split()
    texts = [None, "", " \n\t ", "one", "three short words", passage, "x" * 3000 + " " + some(40)]
    texts += [f"{some(20)}\n{passage}\n{some(5)}" for _ in range(6)]
    texts += [" ".join(base[:i] + ["edited"] + base[i + 1 :]) for i in range(0, 60, 7)]
    texts += [some(n) for n in (4, 9, 40, 200)] + [some(12) + "\n"] * 2
    return texts + texts[3:9]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    rows = [(i, t, "en", ["a", "b", None][i % 3], "clash", "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[-1], (None, "no id here at all", None, "a", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return WORD.findall(text or "")


def test_rule_measurements_match_brute_force(docs, rows, empty):
    def expected(text):
        w, lines = words(text), [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        covered = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(5)}
        return len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines))

    columns = ["n_words", "word_chars", "n_repeat_words", "n_dup_lines"]
    repeats = docs.select("doc_id", F.concat_ws(" ", "text", "text").alias("text"))
    for given, texts in ((docs, [r[1] for r in rows]), (repeats, [" ".join([r[1], r[1]]) if r[1] is not None else "" for r in rows])):
        found = sorted(tuple(r) for r in rule_ledger.rule_ledger(given).select(*columns).collect())
        assert found == sorted(map(expected, texts))
    assert rule_ledger.rule_ledger(empty).count() == 0


def test_ablation_counts_add_up(docs):
    ledger = rule_ledger.rule_ledger(docs).cache()
    found = {r["rule"]: r for r in rule_ledger.ablations(ledger, "v1").collect()}
    for rule in rule_ledger.POLICIES["v1"]:
        assert found[rule]["failed"] == ledger.where(rule_ledger.RULES[rule]).count()


def test_token_counts_match_the_library(docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = sorted((len((r[1] or "").encode()), len(tokenizer.encode(r[1] or "", add_special_tokens=False))) for r in rows)
    # with one common word at most, nearly all counts come by the join
    for common in (1 << 21, 1):
        found = token_counts.count_tokens(docs, path, common).select("n_bytes", "n_tokens").collect()
        assert sorted(map(tuple, found)) == expected
    assert token_counts.count_tokens(empty, path).count() == 0


def test_streamed_duplicates_stay_known_between_calls(spark, docs, rows, tmp_path):
    path, state = str(tmp_path / "docs.parquet"), str(tmp_path / "state")
    docs.where("doc_id >= 12").write.parquet(path)
    stream_dedup.deduplicate(spark, path, state).count()
    docs.where("doc_id < 12 or doc_id is null").write.mode("append").parquet(path)
    found = stream_dedup.deduplicate(spark, path, state).collect()
    texts = {}
    for doc_id, text, *_ in rows:
        texts.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    groups = {i: ids for ids in texts.values() for i in ids}
    assert len(found) == len(rows) and sum(r["kept"] for r in found) == len(texts)
    for row in found:
        ids = groups[row["doc_id"]]
        assert (row["keep_id"], row["group_size"]) == (min((i for i in ids if i is not None), default=None), len(ids))


def test_new_files_with_old_times_are_not_passed_over(spark, tmp_path):
    path, state = tmp_path / "docs.parquet", str(tmp_path / "state")
    spark.createDataFrame([(2, "known")], "doc_id long, text string").write.parquet(str(path))
    stream_dedup.deduplicate(spark, str(path), state).count()
    before = set(path.glob("*.parquet"))
    late = spark.createDataFrame([(1, "known"), (3, "new")], "doc_id long, text string")
    late.coalesce(1).write.mode("append").parquet(str(path))
    for file in set(path.glob("*.parquet")) - before:
        os.utime(file, (86_400, 86_400))
    found = stream_dedup.deduplicate(spark, str(path), state).select("doc_id", "keep_id", "group_size").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2), (2, 1, 2), (3, 3, 1)]


def test_mix_meets_targets(docs, rows, empty):
    found = source_mix.mix_sources(docs).collect()
    assert sorted(r["size"] for r in found) == sorted(len(words(r[1])) for r in rows)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    by_source = {r["source"]: [x for x in found if x["source"] == r["source"]] for r in found}
    total = sum(r["size"] for r in found)
    assert sum(group[0]["target"] for group in by_source.values()) == pytest.approx(1.5 * total)
    for group in by_source.values():
        assert sum(r["taken"] for r in group) == pytest.approx(group[0]["target"], abs=4)
    assert sorted(map(str, found)) == sorted(map(str, source_mix.mix_sources(docs.repartition(5)).collect()))
    assert source_mix.mix_sources(empty).count() == 0 and source_mix.apply_mix(docs).columns == docs.columns


def test_mix_meets_small_targets_with_large_blocks(spark):
    texts = [(i, "w " * 50, "large") for i in range(200)] + [(1000 + i, "w " * 5, "small") for i in range(7)]
    docs = spark.createDataFrame([*texts, (2000, "w " * 333, None)], "doc_id long, text string, source string")
    for slots in (4, 50, 1 << 18):
        mixed = source_mix.mix_sources(docs, max_slots=slots)
        found = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
        assert len(found) == 3
        assert all(abs(r["taken"] - r["target"]) <= 0.5 for r in found)


def test_every_stretch_of_the_schedule_is_mixed(spark):
    sources = spark.createDataFrame([("a", 900, 1200.0), ("b", 500, 300.0)], "source string, source_size long, target double")
    slots = source_mix.schedule(sources, 10).orderBy("place").collect()
    assert sum(r["words"] for r in slots) == 1500
    for i in range(0, len(slots) - 50, 7):
        assert abs(sum(r["source"] == "b" for r in slots[i : i + 50]) - 10) <= 1


def test_schedule_follows_golden_points_through_the_shares(spark):
    sizes, goals, block = {"a": 95, "b": 40, None: 7}, {"a": 130, "b": 80, None: 3}, 10
    rows = [(s, sizes[s], float(goals[s])) for s in sizes]
    sources = spark.createDataFrame(rows, "source string, source_size long, target double")

    def point(i):
        return i * source_mix.GOLDEN % 1.0

    slots = {}
    for s in sizes:
        blocks = sorted(range(-(-sizes[s] // block)), key=point)
        slots[s], missing = [], goals[s]
        while missing:
            b = blocks[len(slots[s]) % len(blocks)]
            slots[s].append((s, b, min(block, sizes[s] - b * block, missing)))
            missing -= slots[s][-1][2]
    total, expected, used = sum(map(len, slots.values())), [], dict.fromkeys(slots, 0)
    for i in range(2 * total):
        start = 0
        for s in slots:
            if start / total <= point(i) < (start + len(slots[s])) / total and used[s] < len(slots[s]):
                expected.append((i, *slots[s][used[s]]))
                used[s] += 1
            start += len(slots[s])
    assert [tuple(r) for r in source_mix.schedule(sources, block).orderBy("place").collect()] == expected
    assert len(expected) == total


def test_bucket_boundaries_are_optimal():
    longest, counts = np.array([1, 3, 4, 9, 10, 30]), np.array([5, 2, 9, 1, 4, 2])

    def cost(uppers):
        return sum(n * min(u for u in uppers if u >= x) for x, n in zip(longest, counts))

    best = min(cost([*chosen, 30]) for chosen in combinations(longest[:-1].tolist(), 2))
    assert cost(length_buckets.choose_boundaries(longest, counts, 3)) == best


def test_batches_hold_every_row_within_budget(docs, rows, empty):
    packed = length_buckets.pack(docs, F.length("text"), buckets=4, token_budget=1000).collect()
    assert len(packed) == len(rows)
    batches = {}
    for row in packed:
        assert row["length"] <= row["padded_length"]
        batches.setdefault((row["bucket"], row["batch"]), []).append(row["padded_length"])
    assert all(sum(b) <= 1000 or len(b) == 1 for b in batches.values())
    assert length_buckets.pack(empty, F.length("text")).count() == 0


def test_batch_lengths_are_tokens(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = sorted((str(r[0]), len(tokenizer.encode(r[1] or "", add_special_tokens=False))) for r in rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = jobs.pack_documents(docs)
    assert sorted(packed.columns) == sorted({*docs.columns, "length", "bucket", "padded_length", "batch"})
    for found in (packed, jobs.packed_batches(spark, str(tmp_path))):
        assert sorted((str(r["doc_id"]), r["length"]) for r in found.collect()) == expected


def test_repeated_lines_go_once_seen(spark, empty):
    texts = {1: "a\nb\nc\nd", 2: "x\nb\nc\n\nd\ny", 3: "b\nc", 4: None, 5: "p\nq\nr\np\nq\nr"}
    docs = spark.createDataFrame([*texts.items(), (5, texts[5])], "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_windows.drop_repeated_lines(docs).collect()}
    assert found == {1: ("a\nb\nc\nd", 0), 2: ("x\n\ny", 3), 3: ("b\nc", 0), 4: (None, 0), 5: ("p\nq\nr", 3)}
    assert line_windows.drop_repeated_lines(empty).count() == 0


def test_long_texts_link_exactly_at_the_threshold(spark):
    # made-up words, all different: 36,754 of 43,240 n-grams are shared, which is 85 % exactly
    shared = [f"w{i}" for i in range(36_757)]
    near = [" ".join([*shared, *(f"{side}{i}" for i in range(3243 + more))]) for side, more in (("a", 0), ("b", 0), ("c", 5))]
    docs = spark.createDataFrame(list(enumerate(near)), "doc_id long, text string")
    sets = [set(zip(*[text.split()[i:] for i in range(4)])) for text in near]
    linked = [100 * len(sets[0] & s) >= 85 * len(sets[0] | s) for s in sets]
    assert linked == [True, True, False]
    found = shingle_join.group_similar(docs, size=4, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {0: 0, 1: 0, 2: 2}


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(6)
    texts = ["\n".join(rng.choice(["a", "b ", "c", "", " "]) for _ in range(rng.randrange(12))) for _ in range(60)]
    rows = [(i if i else None, text, "clash", "clash") for i, text in enumerate(texts)]
    seen, expected = set(), {}
    for doc_id, text, *_ in [*rows[1:], rows[0]]:  # the row without an id comes last
        lines = text.split("\n")
        at = [i for i, line in enumerate(lines) if WORD.search(line)]
        gone = set()
        for w in (at[i : i + 3] for i in range(len(at) - 2)):
            key = tuple(lines[i].strip() for i in w)
            gone |= set(w) if key in seen else set()
            seen.add(key)
        expected[doc_id] = ("\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone), "clash", "clash")
    docs = spark.createDataFrame(rows, "doc_id long, text string, positions string, __id string").repartition(3)
    found = line_windows.drop_repeated_lines(docs).select("doc_id", "text", "n_removed", "positions", "__id")
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected


def test_repeated_bytes_match_brute_force(docs, rows, empty):
    expected, seen = [], set()
    for doc_id, text, *_ in sorted({r[:2] for r in rows}, key=lambda r: (r[0] is None, r[0])):
        raw = (text or "").encode()
        own = [raw[i : i + 50] for i in range(len(raw) - 49)]
        gone = {i + k for i, w in enumerate(own) if w in seen for k in range(50)}
        seen.update(own)
        expected.append((doc_id, bytes(b for i, b in enumerate(raw) if i not in gone)))
    found = {(r["doc_id"], bytes(r["kept"])) for r in suffix_dedup.drop_repeated_bytes(docs, filter_bits=18).collect()}
    assert found == set(expected)
    assert suffix_dedup.drop_repeated_bytes(empty, filter_bits=18).count() == 0


def test_padding_and_common_passages_stay_small(spark):
    # made-up padding, of one byte and of several, between made-up words
    rng = random.Random(9)
    passage = "".join(rng.choices("abcdefgh ", k=300))
    texts = [f"{i}{passage}{'-=' * (i * 7 % 90)}{i * i}{' ' * (40 + i * 13 % 200)}{passage[i:90 + i]}{'abc' * (i % 50)}" for i in range(120)]
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        own = [text[i : i + 50] for i in range(len(text) - 49)]
        gone = {i + k for i, w in enumerate(own) if w in seen for k in range(50)}
        seen.update(own)
        expected[doc_id] = "".join(c for i, c in enumerate(text) if i not in gone).encode()
    for given in (docs.repartition(3), docs.repartition(40)):
        found = suffix_dedup.drop_repeated_bytes(given, filter_bits=18).collect()
        assert {r["doc_id"]: bytes(r["kept"]) for r in found} == expected

    data = np.frombuffer(b"start" + b" " * 100_000 + b"end", np.uint8)
    assert len(suffix_dedup.join_repeats(data, suffix_dedup.anchor_runs(data, 50), 50)[0]) < 100


def test_similar_groups_match_brute_force(docs, rows, empty):
    def grams(text):
        w = words("".join(c.lower() if c.isascii() else c for c in text or ""))
        return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = [(r[0], grams(r[1])) for r in rows]
    group = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        a, b = sets[i][1], sets[j][1]
        if a and b and 100 * len(a & b) >= 85 * len(a | b):
            group = [group[i] if g == group[j] else g for g in group]
    smallest = {g: min((sets[i][0] for i in range(len(sets)) if group[i] == g and sets[i][0] is not None), default=None) for g in group}
    expected = sorted(((sets[i][0], len(sets[i][1]), smallest[g]) for i, g in enumerate(group)), key=str)
    found = shingle_join.group_similar(docs, size=4, percent=85, block=2)
    assert sorted(map(tuple, found.collect()), key=str) == expected
    assert shingle_join.group_similar(empty).count() == 0


def test_small_language_stays_known_beside_a_large_one(spark):
    # made-up text: random letters give the large language over a million different grams, each seen at least twice
    rng = random.Random(3)
    noise = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=100_000)) for _ in range(12)]
    small = "мала мова має мало слів"
    docs = spark.createDataFrame([*[(t, "large") for t in noise * 2], (small, "small")], "text string, lang string")
    trees = language_ppm.learn_languages(docs)
    alone = language_ppm.learn_languages(docs.where("lang = 'small'"))
    assert trees.languages == ["large", "small"]
    assert trees.score(small)[1] == pytest.approx(alone.score(small)[0])
    assert language_ppm.identify(docs.where("lang = 'small'"), trees).first()["lang_pred"] == "small"


def test_languages_and_quality_on_held_out_rows(spark, empty):
    data = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    docs, labels = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    trees = language_ppm.learn_languages(docs.where(~held_out))
    found = language_ppm.identify(docs.where(held_out), trees)
    assert found.where("lang_pred = lang").count() > 0.97 * found.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 34",)], "text string")
    assert {tuple(r) for r in language_ppm.identify(odd, trees).select("lang_pred", "score").collect()} == {("und", 0.0)}
    assert language_ppm.learn_languages(empty) is None

    model = quality_gam.learn(docs, labels.where(~held_out), "quality")
    scored = quality_gam.score_texts(docs, model).join(labels.where(held_out), "doc_id")
    right = scored.where((F.col("score") >= 0.3) == (F.col("quality") == 1)).count()
    assert right > 0.93 * scored.count()
    assert quality_gam.score_texts(odd, model).where("score between 0 and 1").count() == 3
    assert quality_gam.learn(empty, labels, "quality").score(np.zeros((1, len(quality_gam.FEATURES))))[0] == 0.5


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    for n, more, fewer in [(1, 0, 0), (60, 5, 4), (64, 1, 0), (500, 80, 90), (100, 900, 20)]:
        one = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
        other = np.r_[one[fewer:], rng.integers(0, 1 << 63, more, dtype=np.uint64)]
        assert shingle_join.least_difference(shingle_join.sketch(one), shingle_join.sketch(other)) <= more + fewer


def test_documents_around_one_shared_passage_are_not_compared_in_pairs(spark, monkeypatch):
    passage = [f"p{i}" for i in range(53)]
    texts = [" ".join(passage + [f"own{doc}x{i}" for i in range(8)]) for doc in range(60)]
    texts.append(texts[0] + " more")
    compared, similar = [], shingle_join._similar

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return similar(pairs, *rest)

    monkeypatch.setattr(shingle_join, "_similar", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {row.doc_id: row.component_id for row in shingle_join.group_similar(docs, 5, 80).collect()}
    assert groups == {**{doc: doc for doc in range(60)}, 60: 0}
    assert sum(compared) <= 2
