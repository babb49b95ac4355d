"""Chat windows, token totals, web pages, languages and toxicity.  All texts are made up for the test."""

import base64
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from trialkit.llm import chat_windows, language_id, page_wrappers, token_rollup, toxicity


def test_windows_hold_every_turn_once_and_fit(spark):
    rng = random.Random(4)
    nasty = ["</turn>", "<turn>", r"<\turn:text>", r"<\\/turn>", "a < b", "\\", "", None, "word " * 90]
    turns = []
    for conv in range(12):
        first = [(conv, 0, "system", "be brief")] if conv % 2 else []
        turns += first + [(conv, t, rng.choice(["user", "assistant"]), rng.choice(nasty) or f"turn {t}") for t in range(1, 40)]
    turns += [(None, None, None, None), (50, 0, "system", "alone"), (51, 3, "assistant", nasty[0]), (51, 3, "assistant", nasty[0])]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    windows = chat_windows.format_windows(frame, budget=120, history=30).cache()
    assert windows.where("tokens > 120 AND size(loss_spans) > 1").count() == 0
    read = {r["conv_id"]: r for r in chat_windows.read_back(windows).collect()}
    by_conv = defaultdict(list)
    for turn in turns:
        by_conv[turn[0]].append(turn)
    for conv, own in by_conv.items():
        assert read[conv]["n_turns"] == len(own)
        assert read[conv]["loss_chars"] == sum(len(t[3] or "") for t in own if t[2] == "assistant")
    later = windows.where("conv_id = 1 AND window > 1").collect()
    assert later and all(w["formatted"].startswith("<turn>system<turn:text>be brief</turn>") and w["n_repeated"] for w in later)
    assert chat_windows.format_windows(frame.limit(0)).count() == 0


def test_rollup_follows_changes_and_ignores_repeated_batches(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_rollup.TOKENIZER_FILE)
    kinds = "text string, source string, lang string, sign int"
    batches = {
        "first": [("one two three", "s", "en", 1), ("four", "s", "en", 1), (None, None, None, 1), ("gone soon", "t", "en", 1)],
        "second": [("four", "s", "en", -1), ("four five", "s", "en", 1), ("gone soon", "t", "en", -1)],
    }
    table = str(tmp_path / "rollup")
    for name in ("first", "second", "second", "first"):
        token_rollup.commit_batch(token_rollup.signed_totals(spark.createDataFrame(batches[name], kinds), path), table, name)
    got = {r["source"]: (r["documents"], r["tokens"], r["chars"]) for r in token_rollup.read_rollup(spark, table).collect()}
    assert got == {"s": (2, 5, 22), None: (1, 0, 0)}
    # Totals that a stopped task left behind don't count.
    os.rename(f"{table}/commits", f"{tmp_path}/commits")
    token_rollup.commit_batch(token_rollup.signed_totals(spark.createDataFrame(batches["first"][:1], kinds), path), table, "first")
    os.rename(f"{table}/commits", f"{tmp_path}/lost")
    os.rename(f"{tmp_path}/commits", f"{table}/commits")
    assert {r["source"]: r["tokens"] for r in token_rollup.read_rollup(spark, table).collect()} == {"s": 5, None: 0}


def test_tokens_around_very_long_white_space(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_rollup.TOKENIZER_FILE)
    with open(path, "rb") as file:
        ranks = file.read()
    long = spark.createDataFrame([("a" + " " * 1_000_000 + "b",), (" \n" * 500_000,)], "text string")
    assert [r[0] for r in long.select(token_rollup.token_count(long.text, ranks)).collect()] == [1_000_001, 1_000_000]
    pairs = (line.split() for line in ranks.splitlines() if line)
    vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
    encoding = tiktoken.Encoding("t", pat_str=token_rollup.SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    monkeypatch.setattr(token_rollup, "LONG_SPACE", re.compile(token_rollup.LONG_SPACE.pattern.replace("1000", "2")))
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choices([" ", "\n", "\t", "\u00a0", "word", "it's", "7", "!"], k=rng.randint(0, 12)))
        assert token_rollup.count_tokens(encoding, text) == len(encoding.encode_ordinary(text))


PAGE = """<html><head><title>t</title></head><body class="has-sidebar"><nav><a>Home</a></nav><div class="cookie-notice">Accept</div>
{body}<aside>More</aside><section id="comments"><article class="comment"><p>First!</p></article></section><footer>&copy; x</footer></body></html>"""


def test_main_text_with_and_without_an_article(spark):
    article = "<article><header><h1>T&amp;C {i}</h1></header><p>One<b>two</b>  {i}<p>Three<br>four<form>Sign up</form></article>"
    plain = "<div class='top'>Daily paper</div><div class='story'><p>Story {i}</p></div>"
    rows = [(i, "https://a.example/x", PAGE.format(body=article.format(i=i))) for i in range(3)]
    rows += [(10 + i, "https://b.example/x", PAGE.format(body=plain.format(i=i))) for i in range(3)]
    rows += [(20, None, None), (21, "not a url", ""), (22, "https://c.example", "<p>only &lt;one&gt; <script>x('</p>')</script>page")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r["page_id"]: r["text"] for r in page_wrappers.extract_main_text(pages).collect()}
    assert [got[i] for i in range(3)] == [f"T&C {i} Onetwo {i} Three four" for i in range(3)]
    assert [got[10 + i] for i in range(3)] == [f"Story {i}" for i in range(3)]
    assert (got[20], got[21], got[22]) == ("", "", "only <one> page")
    assert page_wrappers.extract_main_text(pages.limit(0)).count() == 0


def test_only_texts_of_several_pages_are_template(spark):
    story = "<div class='top'><p>Daily paper</p><p>Since 1900</p></div><h1>Title {i}</h1>{more}<div class='story'><p>Story {i} goes on for a long time</p><p>End {i}</p></div>"
    one = PAGE.format(body=story.format(i=0, more=""))
    rows = [(i, "https://one.example/x", one) for i in range(4)]
    rows += [(10 + i, "https://many.example/x", PAGE.format(body=story.format(i=i, more="<h2>Only here</h2>" * (i == 2)))) for i in range(4)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r["page_id"]: r["text"] for r in page_wrappers.extract_main_text(pages).collect()}
    assert {got[i] for i in range(4)} == {"Daily paper Since 1900 Title 0 Story 0 goes on for a long time End 0"}
    assert [got[10 + i] for i in range(4)] == [f"Title {i} {'Only here ' * (i == 2)}Story {i} goes on for a long time End {i}" for i in range(4)]


@pytest.mark.parametrize("around", ["<article>{}</article>", "<p>Daily paper</p><p>Since 1900</p><div><div>{}</div></div>"])
def test_articles_keep_text_that_other_pages_share(spark, around):
    """Headings that all pages have, and near copies that differ in one paragraph."""
    body = "<h1>Title {i}</h1><p>The story of day {i} as it was told</p><h2>Background</h2><p>What came before day {i}</p>"
    copy = "<h1>Closed</h1><p>We are closed today.</p><p>Asked for by {i} readers</p><p>Come again.</p>"
    rows = [(i, "https://a.example/x", PAGE.format(body=around.format(body.format(i=i)))) for i in range(4)]
    rows += [(10 + i, "https://b.example/x", PAGE.format(body=around.format(copy.format(i=i)))) for i in range(4)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r["page_id"]: r["text"] for r in page_wrappers.extract_main_text(pages).collect()}
    assert [got[i] for i in range(4)] == [f"Title {i} The story of day {i} as it was told Background What came before day {i}" for i in range(4)]
    assert [got[10 + i] for i in range(4)] == [f"Closed We are closed today. Asked for by {i} readers Come again." for i in range(4)]


def test_a_head_without_end_tag_hides_no_text():
    page = "<html><head class=ad><meta charset=utf-8><title>Tab</title><style>p{{}}</style>{end}<body><title-card>Big</title-card><p>Story</p></body></html>"
    blocks = page_wrappers.page_blocks(page.format(end=""))
    assert [b.text for b in blocks] == ["Big", "Story"] and not any(b.other_part for b in blocks)
    assert blocks == page_wrappers.page_blocks(page.format(end="</head>"))


def test_wrapper_folds_repeats_and_marks_optional_parts():
    Item = page_wrappers.Item
    one = page_wrappers.fold_repeats([Item("h", 1, False), *[Item("p", n, False) for n in range(2, 6)], Item("f", 9, False)])
    two = [Item("h", 7, False), Item("ad", 8, False), Item("p", 5, False), Item("f", 9, False)]
    merged = page_wrappers.align(one, two)
    assert merged == [Item("h", 0, False), Item("ad", 8, True), Item("(p)+", 0, False), Item("f", 9, False)]


def sentences(letters, n, seed):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(letters, k=5)) for _ in range(20)) for _ in range(n)]


def test_languages_of_held_out_texts(spark):
    spoken = {"aa": "abcdeeee", "bb": "efghijjj"}
    train = [(t, lang) for lang, letters in spoken.items() for t in sentences(letters, 60, lang)] + [(None, "aa"), ("x", None)]
    identifier = language_id.LanguageIdentifier.fit(spark.createDataFrame(train, "text string, lang string"))
    texts = [(lang, t) for lang, letters in spoken.items() for t in sentences(letters, 20, lang + "new")]
    docs = spark.createDataFrame(texts + [("und", None), ("und", "12 :)"), ("und", "")], "expected string, text string")
    got = identifier.predict(docs).collect()
    assert all(r["expected"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in got)
    nothing = language_id.LanguageIdentifier.fit(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in nothing.predict(docs).collect()} == {"und"}


def plain_kneser_ney(text):
    """Probability of the last letter of a run given those before it, straight from the definition."""
    padded = "   " + text
    levels = {4: Counter(padded[i : i + 4] for i in range(len(text)))}
    for n in (3, 2, 1):
        levels[n] = Counter(run[1:] for run in levels[n + 1])

    def probability(run):
        if not run:
            return 1 / (1 << 16)
        counts = levels[len(run)]
        often = Counter(counts.values())
        discount = often[1] / (often[1] + 2 * often[2]) if often[1] and often[2] else 0.5
        alike = [n for other, n in counts.items() if other[:-1] == run[:-1]]
        shorter = probability(run[1:])
        return (max(counts[run] - discount, 0) + discount * len(alike) * shorter) / sum(alike) if alike else shorter

    return probability


@pytest.mark.parametrize("rarest", [0, 0.1])
def test_character_models(spark, monkeypatch, rarest):
    """Equal to the definition; and probabilities still add up to one without the rare runs."""
    text = "abra cadabra abba barbara"
    monkeypatch.setattr(language_id, "RAREST_SHARE", rarest)
    docs = spark.createDataFrame([(text, "a", 1.0), ("zyx zzy", "z", 2.0)], "text string, lang string, score double")
    identifier = language_id.LanguageIdentifier.fit(docs)
    model = identifier.models[0]
    if not rarest:
        plain = plain_kneser_ney(text)
        for run in ["abra", " cad", "bbab", "rabz", "qqqq", "zara", "   a"]:
            packed = np.array([sum(ord(c) << 16 * k for k, c in enumerate(reversed(run)))], np.uint64)
            assert np.exp(model.log_probability(packed))[0] == pytest.approx(plain(run))
    after = np.uint64(language_id.packed_runs("abra")[-1] << np.uint64(16))
    assert np.exp(model.log_probability(after | np.arange(1 << 16, dtype=np.uint64))).sum() == pytest.approx(1)
    assert all(r["lang_pred"] == r["lang"] and r["score"] <= 1 for r in identifier.predict(docs).collect())


@pytest.mark.parametrize("text", ["\u0130", "\U0001d400", "\U00020000", "a"])
def test_letters_of_every_plane_count(text):
    assert len(language_id.packed_runs(text)) == 1
    assert len(language_id.packed_runs("\U0001f600 1")) == 0


def test_long_texts_score_alike_in_blocks(monkeypatch):
    rng = np.random.default_rng(2)
    texts = [rng.integers(1, 500, n).astype(np.int32) for n in (0, 1, 70, 3, 400, 0)]
    model = toxicity.ToxicityModel()
    model.known[:] = True
    model.word_languages = rng.normal(size=(toxicity.BUCKETS, 3)).astype(np.float32)
    whole = model.logits(texts)
    monkeypatch.setattr(toxicity, "WORDS_AT_ONCE", 16)
    blocks = model.logits(texts)
    assert np.allclose(whole[0], blocks[0], atol=1e-5) and (whole[1] == blocks[1]).all()


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(3)
    common, insults = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)], ["dolt", "oaf", "twit"]
    rows = []
    for i in range(900):
        text = rng.choices(common, k=60)
        if i % 5 == 0:
            text[rng.randrange(60)] = rng.choice(insults)
        rows.append((i, " ".join(text), "en" if i % 2 else None, int(i % 5 == 0)))
    docs = spark.createDataFrame(rows + [(9000, None, None, None), (9001, "", None, None)], "doc_id long, text string, lang string, toxic int")
    model = toxicity.train_toxicity(docs, docs.where("doc_id < 600"))
    scored = toxicity.score_toxicity(docs, model)
    assert scored.where(F.col("score").isNull() | ~F.col("score").between(0, 1)).count() == 0
    tested = scored.where("doc_id BETWEEN 600 AND 899")
    assert tested.where("predicted = toxic").count() >= 0.95 * tested.count()
    unlabelled = toxicity.train_toxicity(docs.select("doc_id", "text", "lang"), docs.limit(0).select("doc_id", "toxic"))
    assert toxicity.score_toxicity(docs, unlabelled).agg(F.max("predicted")).first()[0] == 0


def test_thresholds_suit_the_mix_of_all_labelled_texts():
    logits, toxic = np.array([3.0, 2.0, 1.0, 0.0]), np.array([1, 0, 1, 0])
    assert toxicity.ToxicityModel._best_threshold(logits, toxic, np.ones(4)) == 0.5
    assert toxicity.ToxicityModel._best_threshold(logits, toxic, np.where(toxic, 1, 10)) == 2.5
