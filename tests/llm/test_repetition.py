"""Periodic runs, MinHash groups and collocations against plain versions.  All texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from trialkit.llm import minhash_groups, periodic_runs, phrases
from trialkit.llm.storage import LARGE_ROWS

SCHEMA = "doc_id long, text string, lang string, node long, runs string, key string, n string"
ODD = [(None, None), (None, ""), (901, None), (902, ""), (903, " \n\t"), (904, "a"), (904, "a"), (905, "word " * 30_000)]


def table(spark, texts):
    """Documents with columns whose names the jobs use inside."""
    rows = [(i, text, "en" if (i or 0) % 2 else None, 1, "r", "k", "n") for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        same = [False, *(a == b for a, b in zip(words, words[period:])), False]
        edges = [i for i in range(len(same) - 1) if same[i] != same[i + 1]]
        for start, end in zip(edges[::2], edges[1::2]):
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_text(rng):
    words = []
    for _ in range(rng.randint(1, 5)):
        passage = [rng.choice("abcdefgh"[: rng.choice([1, 2, 8])]) for _ in range(rng.randint(1, 30))]
        words += (passage * rng.randint(1, 9))[: rng.randint(1, 200)]
    return " ".join(words)


def test_runs_equal_a_search_over_all_periods(spark):
    texts = [(i, periodic_text(random.Random(i))) for i in range(60)]
    got = {r["doc_id"]: r for r in periodic_runs.periodic_runs(table(spark, texts + ODD)).collect()}
    assert sum(len(r["runs"]) for r in got.values()) > 40
    for doc_id, text in texts:
        words = text.split()
        expected = plain_runs(words)
        assert [tuple(r) for r in got[doc_id]["runs"]] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert got[doc_id]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert [tuple(r) for r in got[905]["runs"]] == [(0, 30_000, 1)] and got[905]["collapsed"] == "word"
    assert got[901]["runs"] == [] and got[903]["collapsed"] == ""
    report = {r["doc_id"]: r for r in periodic_runs.run_report(table(spark, texts + ODD)).collect()}
    assert (report[905]["exponent_milli"], report[902]["start"], report[902]["n_runs"]) == (30_000_000, None, 0)
    assert periodic_runs.run_report(table(spark, texts).limit(0)).count() == 0


def test_texts_share_no_runs():
    words = np.array([1, 2, 3] * 6)
    assert len(periodic_runs.find_runs(np.r_[words, words], np.repeat([0, 1], 18))) == 0
    assert periodic_runs.find_runs(np.r_[words, words], np.zeros(36, int)).tolist() == [[0, 36, 3]]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def test_groups_equal_all_pairs(spark):
    rng, texts = random.Random(1), []
    for base in range(14):
        original = [f"w{rng.randrange(900)}" for _ in range(rng.choice([8, 150, 400]))]
        for copy in range(14):
            changed = list(original)
            for _ in range(copy % 7):
                changed[rng.randrange(len(changed))] = f"New{rng.randrange(3)}"
            texts.append((base * 20 + copy + 1, " ".join(changed)))
    texts += ODD
    got = {r["ref"]["id"]: r for r in minhash_groups.similar_documents(table(spark, texts)).collect()}
    sets = [shingles(t) for _, t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    for a, (doc_id, _) in enumerate(texts):
        if doc_id is not None:
            assert got[doc_id]["n_shingles"] == len(sets[a])
            assert got[doc_id]["component_id"] == min(i for g, (i, _) in zip(group, texts) if g == group[a] and i is not None)
    assert len(set(group)) > 20 and minhash_groups.similar_documents(table(spark, texts).limit(0)).count() == 0


def test_differing_bits_never_outnumber_differing_shingles():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a = np.unique(rng.integers(0, 1 << 63, 300, dtype=np.uint64))
        b = np.unique(np.r_[a[: rng.integers(1, 300)], rng.integers(0, 1 << 63, 40, dtype=np.uint64)])
        _, _, bitmaps = minhash_groups._signed([a, b])
        assert np.bitwise_count((bitmaps[0] ^ bitmaps[1]).view(np.uint64)).sum() <= len(np.setxor1d(a, b))


@pytest.mark.parametrize("shard_words", [phrases.SHARD_WORDS, 500])
def test_collocations_equal_plain_counts(spark, monkeypatch, shard_words):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    rng = random.Random(4)
    parts = ["New York", "new york city", "the", "of the", "a\tb", "É x", "end.", "stop;now", "x x x", "\n", "rare%d"]
    texts = [(i, " ".join(p % rng.randrange(99) if "%" in p else p for p in rng.choices(parts, k=80))) for i in range(60)]
    docs = table(spark, texts + ODD[:-1])
    got = sorted(map(tuple, phrases.top_collocations(docs, limit=15, min_count=12).collect()))
    expected = []
    for lang in ("en", "und"):
        found, n = Counter(), 0
        for i, text in texts + ODD[:-1]:
            if ("en" if (i or 0) % 2 else "und") == lang:
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    n += len(words)
                    found.update(tuple(words[a : a + k]) for k in range(1, 6) for a in range(len(words) - k + 1))
        often = {p: c for p, c in found.items() if c >= 12}
        covered = {p[a:b] for p, c in often.items() for a in range(len(p)) for b in range(a + 1, len(p) + 1) if b - a < len(p) and often[p[a:b]] <= c}
        scored = []
        for p, a in often.items():
            if len(p) > 1 and p not in covered:
                score, cut = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p), found[p[:cut]], found[p[cut:]]))
        expected += [(lang, i + 1, p, -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:15])]
    assert got == sorted(expected) and len(got) == 30
    assert phrases.top_collocations(docs.limit(0)).count() == 0


def test_tasks_get_a_few_texts_or_shards_at_once(spark, monkeypatch):
    def bounded(make):
        def made(*args):
            run = make(*args)

            def checked(batches):
                def small():
                    for batch in batches:
                        assert batch.nbytes < 4 << 20
                        yield batch

                yield from run(small())

            return checked

        return made

    for name in ("_build", "_count", "_spell"):
        monkeypatch.setattr(phrases, name, bounded(getattr(phrases, name)))
    before = [spark.conf.get(name) for name in LARGE_ROWS]
    docs = spark.range(0, 3000, 1, 1).selectExpr("'en' AS lang", "repeat(concat('red fox ', id, ' '), 330) AS text")
    assert phrases.top_collocations(docs).count() > 0
    assert [spark.conf.get(name) for name in LARGE_ROWS] == before
