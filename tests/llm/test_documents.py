"""Document jobs against plain versions.  All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest

from trialkit.llm import decontamination, line_frequency, repeated_lines, simhash_groups, source_mix

SCHEMA = "doc_id long, text string, lang string, source string, ref string, doc string, hits int, copies string"


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))


def table(spark, texts):
    """Documents with columns whose names the jobs use inside."""
    rows = [(i, text, "en", source, "r", "d", 1, "c") for i, text, source in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_rows():
    return [(None, None, None), (None, "", "s"), (901, None, "s"), (902, "", None), (903, " \n\t", "s"), (904, "a", "s"), (904, "a", "s")]


def test_fingerprint_of_known_shingles():
    assert simhash_groups.fingerprint(None) == simhash_groups.fingerprint(" \n") == 0
    assert simhash_groups.fingerprint("One TWO three") == simhash_groups.fingerprint("one\ttwo\n three")


@pytest.mark.parametrize("group_limit", [1000, 3])
def test_near_duplicate_groups_equal_all_pairs(spark, odd_rows, group_limit):
    rng = random.Random(1)
    texts = []
    for base in range(12):
        original = words(150, base).split()
        for copy in range(6):
            changed = list(original)
            for _ in range(copy):
                changed[rng.randrange(150)] = "changed"
            texts.append((base * 10 + copy, " ".join(changed), "s"))
    docs = table(spark, texts + odd_rows)
    got = {r["ref"]["id"]: r for r in simhash_groups.near_duplicate_groups(docs, group_limit=group_limit).collect()}
    prints = [(i, simhash_groups.fingerprint(t)) for i, t, _ in texts + odd_rows]
    group = list(range(len(prints)))
    for _ in prints:
        for a, (_, x) in enumerate(prints):
            for b, (_, y) in enumerate(prints):
                if ((x ^ y) & (1 << 64) - 1).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    for a, (doc_id, _) in enumerate(prints):
        members = [i for g, (i, _) in zip(group, prints) if g == group[a] and i is not None]
        assert got[doc_id]["component_id"] == min(members)
    kept = simhash_groups.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_no_repeated_run_is_left(spark, odd_rows):
    shared = [words(12, 100 + i) for i in range(9)]
    texts = [(i, "\n".join([words(9, i), *shared[i % 3 : 9 - i % 2], words(30, 50 + i)]), "s") for i in range(8)]
    texts += [(20, words(60, 7), "s"), (21, words(60, 7) + "\n" + words(60, 7), "s"), (22, words(20, 8), "s"), (23, words(20, 8), "s")]
    docs = table(spark, texts + odd_rows)
    out = repeated_lines.remove_repeated_lines(docs).select("doc.*", "n_removed")
    got = {r["doc_id"]: r for r in out.collect()}
    assert out.count() == docs.count() and got[0]["n_removed"] == 0 and got[22]["text"] == got[23]["text"] == words(20, 8)
    assert got[21]["text"] == "" and got[20]["text"] == words(60, 7) and got[901]["text"] is None
    runs = Counter()
    for doc_id, _, _ in texts:
        lines = got[doc_id]["text"].split("\n")
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if len(" ".join(lines[a:b]).split()) >= repeated_lines.GUARANTEE_WORDS:
                    runs[tuple(lines[a:b])] += 1
                    break
    assert max(runs.values()) == 1


def test_a_passage_goes_whole_if_its_first_holder_has_a_part(spark):
    # Four lines of 15 words; the first document has the first three, the second all four.
    texts = []
    for n in range(0, 120, 10):
        passage = [words(15, f"passage {n + i}") for i in range(4)]
        own = [words(30, f"own {n + i}") for i in range(5)]
        held = [[own[0], *passage[:3], own[1]], [own[2], *passage], [own[3], *passage, own[4]]]
        texts += [(n + i, "\n".join(lines), "s") for i, lines in enumerate(held)]
    got = {r["doc_id"]: r["n_removed"] for r in repeated_lines.remove_repeated_lines(table(spark, texts)).select("doc.*", "n_removed").collect()}
    assert [got[n + 2] for n in range(0, 120, 10)] == [4] * 12


def test_quality_measures(spark, odd_rows):
    texts = [(1, "a b c a b c # x\nrow one\nrow one\n\n<x> | $", "s"), (2, words(80, 1), "s"), (3, ("tell me more " * 30), "s")]
    docs = table(spark, texts + odd_rows)
    got = {r["doc"]["doc_id"]: r for r in line_frequency.with_quality(docs).collect()}
    for doc_id, text, _ in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(found, found[1:], found[2:]))
        covered = {i + k for i, run in enumerate(zip(found, found[1:], found[2:])) if runs[run] > 1 for k in range(3)}
        row = got[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(found), sum(map(len, found)), len(covered))
    assert got[1]["n_symbols"] == 5 and got[1]["n_dup_lines"] == 1
    assert [i for i, r in got.items() if r["kept"]] == [2]


def test_boilerplate_lines_go_and_depleted_documents_with_them(spark):
    notice = words(70, 500)
    texts = [(i, f"{words(100, i)}\n{notice}", "host") for i in range(30)] + [(99, f"{notice}\n{words(10, 99)}", "host")]
    texts += [(200 + i, f"{words(60, 1000)}\n{words(60, 1001)}", "host") for i in range(40)]
    kept = {r["doc_id"]: r["text"] for r in line_frequency.keep_good_documents(table(spark, texts)).collect()}
    assert kept[3] == words(100, 3) and 99 not in kept
    assert all(200 + i in kept for i in range(40)), "copies of one document are no boilerplate"


def test_benchmark_hits_equal_a_plain_scan(spark, odd_rows):
    items = [(1, words(25, 1)), (2, "Two Words"), (3, None), (4, "..."), (4, words(25, 1)), (None, words(12, 2))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    inside = words(25, 1).upper().split()
    texts = [
        (1, " ".join(["Start", *inside[3:20], "end"]), "s"),
        (2, "some, two; words here. É", "s"),
        (3, words(40, 9), "s"),
        (4, " ".join([words(30, 4), *inside[:9]]), "s"),
        (5, words(60, 5) + " - " + " ".join(inside) + "! tail", "s"),
    ]
    docs = table(spark, texts + odd_rows)
    windows = decontamination.benchmark_windows(benchmark).cache()
    hits = decontamination.benchmark_hits(decontamination.scan_documents(docs, windows), windows)
    got = {r["ref"]["id"]: (r["n_hit"], r["items"]) for r in hits.collect()}
    assert got == {1: (17, ["1", "4"]), 2: (2, ["2"]), 5: (25, ["1", "4"])}
    clean = {r["doc_id"]: r["text"] for r in decontamination.remove_benchmark_text(docs, benchmark).collect()}
    assert 1 not in clean and clean[3] == words(40, 9) and clean[2] == "some here. É" and clean[5] == words(60, 5) + "! tail"


def test_text_after_the_last_word_stays(spark):
    item = words(12, 1)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [(1, f"{words(40, 2)} {item} (the end.)\n\n", "s"), (2, f"{words(40, 3)} {item}.\n", "s")]
    clean = {r["doc_id"]: r["text"] for r in decontamination.remove_benchmark_text(table(spark, texts), benchmark).collect()}
    assert clean == {1: f"{words(40, 2)} (the end.)\n\n", 2: f"{words(40, 3)}.\n"}


def test_a_large_benchmark_in_blocks_gives_the_same_rows(spark, monkeypatch, tmp_path):
    texts = [(1, words(30, 1), "a"), (1, words(30, 1), "a"), (2, words(12, 2), "a"), (3, words(40, 3), "a"), (4, None, "a")]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    items = [(1, words(30, 1)), (2, "x " + words(12, 2)), (3, words(15, 4))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    whole = sorted(map(tuple, decontamination.benchmark_overlap_job(spark, str(tmp_path)).collect()))
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", 8)
    blocks = sorted(map(tuple, decontamination.benchmark_overlap_job(spark, str(tmp_path)).collect()))
    assert whole == blocks and [row[:3] for row in whole] == [(1, 30, 30), (1, 30, 30), (2, 12, 12), (3, 40, 0), (4, 0, 0)]


def test_targets_share_excess_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_mix.source_targets(sizes).collect()}
    # Half as much again as 2,010 words; a stops at 20, b and c share the rest one to two.
    assert got == pytest.approx({"a": 20.0, "b": 2995 / 3, "c": 2 * 2995 / 3, None: 0.0})


def test_mix_comes_near_its_targets(spark, odd_rows):
    texts = [(i, words(10 + i % 90, i), f"s{i % 3}") for i in range(300)]
    rows = source_mix.mix_sources(table(spark, texts + odd_rows)).collect()
    again = source_mix.mix_sources(table(spark, texts + odd_rows)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again)) and len(rows) == 307
    source = {i: s for i, _, s in texts}
    for name in ("s0", "s1", "s2"):
        own = [r for r in rows if source.get(r["ref"]["id"]) == name]
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(own[0]["target"], rel=0.02)
    assert max(r["copies"] for r in rows) <= 2


def test_empty_tables(spark):
    none = table(spark, [(1, "x", "s")]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for job in (
        simhash_groups.keep_one_per_group,
        repeated_lines.remove_repeated_lines,
        line_frequency.keep_good_documents,
        source_mix.sample_mix,
        lambda docs: decontamination.remove_benchmark_text(docs, benchmark),
    ):
        assert job(none).count() == 0
