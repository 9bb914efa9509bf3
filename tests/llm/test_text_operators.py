"""Text operators on small made-up rows, against plain Python versions."""

import hashlib
import itertools
import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

from tidewire.llm import bpe
from tidewire.llm.components import components
from tidewire.llm.containment import contained_items
from tidewire.llm.html_text import Page, TreeModel, extract_main_text, labelled_pages
from tidewire.llm.language import LanguageModel, identify_languages, train_language_model
from tidewire.llm.line_dedup import drop_repeated_lines
from tidewire.llm.near_duplicates import near_duplicates
from tidewire.llm.quality import judge_quality, text_statistics
from tidewire.llm.toxicity import score_toxicity, train_toxicity_model
from tidewire.llm.urls import judge_urls, labelled_addresses

ODD = [None, "", " \n\t ", "one", "é" * 3000, "a b c d", "A B C D", "same line that is long enough\n" * 4, "\x0b\x0c", "x  y \n z", "日本語 の テキスト です よ ね"]


def table(spark, texts, first=0, schema="doc_id long, text string"):
    """Documents with further columns whose names the operators use themselves."""
    docs = spark.createDataFrame([(first + i, t) for i, t in enumerate(texts)], schema)
    return docs.selectExpr("*", "'kept' AS id", "1 AS score", "'x' AS component")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text):
    found = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = words(found)
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def near_copies():
    """Made-up copies of a few texts, each with some words changed."""
    rnd = random.Random(3)
    texts = []
    for base in range(6):
        original = [f"w{base}x{rnd.randint(0, 500)}" for _ in range(120)]
        for _ in range(12):
            copy = list(original)
            for _ in range(rnd.choice([0, 1, 2, 4, 8])):
                copy[rnd.randrange(len(copy))] = f"new{rnd.randint(0, 10 ** 9)}"
            texts.append(" ".join(copy))
    return texts


def strays():
    """Made-up texts that all derive from one: many are too far from it to be
    linked with it, and some of those are near each other."""
    rnd = random.Random(4)
    original = [f"s{k}" for k in range(100)]
    texts = [" ".join(original)]

    def changed(text, times):
        text = list(text)
        for _ in range(times):
            k = rnd.randrange(len(text))
            text[k:k + 1] = rnd.choice([[], [f"v{rnd.randrange(6)}"], [f"v{rnd.randrange(6)}", text[k]]])
        return text

    for _ in range(120):
        texts.append(" ".join(changed(original, rnd.randint(0, 9))))
    for _ in range(12):
        far = changed(original, rnd.randint(4, 9))
        texts += [" ".join(changed(far, rnd.randint(0, 4))) for _ in range(4)]
    return texts


@pytest.mark.parametrize("copies", [near_copies, strays])
def test_near_duplicates_match_brute_force(spark, copies):
    texts = ODD + copies()
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_duplicates(table(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert all(got[i].n_shingles == len(sets[i]) and got[i].kept == (group[i] == i) for i in got)
    assert near_duplicates(table(spark, [])).count() == 0


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_repeated_lines_match_brute_force(spark):
    rnd = random.Random(5)
    lines = ["Shared line of some length", "  shared LINE of some length\t", "short", "", "Another shared line, also long", "É is upper case in this line", "é is upper case in this line"]
    texts = ODD + ["\n".join(rnd.choice([*lines, f"own line number {rnd.random()}"]) for _ in range(rnd.randint(1, 90))) for _ in range(60)]
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    got = {r.doc_id: r for r in drop_repeated_lines(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        own = (text or "").split("\n")
        stays = [x for x in own if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (got[i].text or "", got[i].n_lines, got[i].n_dropped) == ("\n".join(stays), len(own), len(own) - len(stays))
    assert got[0].text is None and drop_repeated_lines(table(spark, [])).count() == 0


def test_contained_items_match_brute_force(spark):
    rnd = random.Random(9)
    items = [" ".join(f"i{k}w{j}" for j in range(n)) for k, n in enumerate([3, 5, 9, 30, 70, 300])] + [None, "", "i1w0 i1w1 i1w2 i1w3 i1w4"]
    texts = [*ODD, items[0]]
    for _ in range(60):
        part = rnd.choice(items[1:6]).split()
        cut = part[:max(1, int(len(part) * rnd.choice([0.6, 0.8, 1])))]
        texts.append(" ".join([*(f"o{rnd.random()}" for _ in range(rnd.randint(0, 400))), *cut, "end"]))
    sets, wanted = [shingle_set(t) for t in texts], [shingle_set(t) for t in items]
    expected = {(d, i) for d, s in enumerate(sets) for i, w in enumerate(wanted) if w and 100 * len(s & w) >= 75 * len(w)}
    expected |= {(d, 0) for d, text in enumerate(texts) if f" {items[0]} " in f" {text} "}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = contained_items(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected) > 20
    assert contained_items(table(spark, texts), benchmark.limit(0)).count() == 0


def test_short_and_unspaced_items_are_found_inside_documents(spark):
    filler = " ".join(f"w{k}" for k in range(300))
    items = ["Who wrote Hamlet?", "name the red planet", "the end", "水の化学式は何ですか", "日本の首都", "ดาวอังคาร", "Who wrote Hamlet?"]
    texts = [f"{filler} who wrote hamlet? {filler} who wrote hamlet?", f"{filler} name the red\nplanet {filler}", f"{filler} the end", "The End",
             f"問題。水の化学式は何ですか？答えは{filler}", f"これは日本の首都です {filler}", f"ชื่อดาวอังคารคือ {filler}", "who wrote hamlet?", f"{filler} wrote hamlet? who", "水の話だけです。何もありません"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = sorted((r.doc_id, r.item_id) for r in contained_items(table(spark, texts), benchmark).collect())
    assert found == [(0, 0), (0, 6), (1, 1), (3, 2), (4, 3), (5, 4), (6, 5), (7, 0), (7, 6)]


def test_documents_of_very_many_repeated_lines(spark):
    lines = "\n".join(f"a line that three documents share {k}" if k % 3 else "own" for k in range(300_000))
    docs = spark.range(4).select(F.col("id").alias("doc_id"), F.lit(lines).alias("text"))
    got = {r.doc_id: (r.n_dropped, r.size) for r in drop_repeated_lines(docs).select("doc_id", "n_dropped", F.char_length("text").alias("size")).collect()}
    assert got == dict.fromkeys(range(3), (200_000, 4 * 100_000 - 1)) | {3: (0, len(lines))}


def test_token_ids_match_the_reference_encoder_and_decode_again(spark):
    ranks = bpe.read_ranks(bpe.default_vocabulary())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoder = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(1)
    texts = ODD + ["".join(rnd.choice(" \n\tab1'\xa0.s\0éß日🙂") for _ in range(rnd.randint(0, 40))) for _ in range(400)] + ["it's they'll\x1c\x1d x", "ab" * 4000]
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(table(spark, texts))).collect()}
    for i, text in enumerate(texts):
        assert got[i].token_ids == encoder.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()
    assert bpe.decode(bpe.encode(table(spark, []))).count() == 0


def test_text_statistics_match_brute_force(spark):
    rnd = random.Random(2)
    texts = ODD + [" ".join(rnd.choice(["a", "of", "f", "b#", "the", "Zoo!", "x\n", "y"]) for _ in range(rnd.randint(1, 80))) for _ in range(150)]
    got = {r.doc_id: r for r in text_statistics(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = Counter(tuple(found[k:k + 3]) for k in range(len(found) - 2))
        repeated = {k + j for k in range(len(found) - 2) if windows[tuple(found[k:k + 3])] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_drops_symbol_noise_and_keeps_prose(spark):
    rnd = random.Random(4)
    prose = [" ".join(f"word{rnd.randint(0, 9999)}" for _ in range(80)) for _ in range(40)]
    noise = [" ".join(f"word{rnd.randint(0, 9999)}###" for _ in range(80)) for _ in range(6)]
    got = {r.doc_id: r.kept for r in judge_quality(table(spark, prose + noise + ODD)).collect()}
    assert [got[i] for i in range(len(prose) + len(noise) + len(ODD))] == [True] * 40 + [False] * (6 + len(ODD))
    assert judge_quality(table(spark, [])).count() == 0


def test_language_spans(spark):
    model = LanguageModel(["en", "fr", "ru"], [["the of and that is with for this " * 50], ["le la les des est pour une avec " * 50], ["это и на не что он как " * 50]])
    mixed = "the of this is with les des pour une avec la les это на что он"
    got = {r.doc_id: r for r in identify_languages(table(spark, [mixed, None, "", "12 ..", "что он"]), model).collect()}
    assert [(s.language, mixed[s.start:s.stop]) for s in got[0].spans] == [
        ("en", "the of this is with"), ("fr", "les des pour une avec la les"), ("ru", "это на что он")]
    assert [got[i].lang_pred for i in range(1, 5)] == ["und", "und", "und", "ru"]
    empty = train_language_model(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in identify_languages(table(spark, ODD), empty).collect()} == {"und"}


def test_only_letters_of_any_script_have_a_language(spark):
    model = LanguageModel(["en", "fr", "hi"], [["the of and that is with for this " * 50], ["le la les des été pour où avec " * 50], ["यह हिन्दी में है और नहीं " * 50]])
    without = ["12 € – 30 €", "…", "🙂🙂", "\xa0\u2003", "٣٤٥", "❤\ufe0f 1\ufe0f\u20e3", "\u0301", "«»", "，。"]
    texts = ["the", *without, "été…où – 5 €", "हिन्दी में", "e\u0301t"]
    got = {r.doc_id: r for r in identify_languages(table(spark, texts).coalesce(1), model).collect()}
    assert [(got[i].lang_pred, got[i].score, got[i].spans) for i in range(1, len(without) + 1)] == [("und", 0.0, [])] * len(without)
    assert [(got[i].lang_pred, [(s.start, s.stop) for s in got[i].spans]) for i in (0, 10, 11)] == [("en", [(0, 3)]), ("fr", [(0, 6)]), ("hi", [(0, 10)])]
    assert [(s.start, s.stop) for s in got[12].spans] == [(0, 3)]


def test_held_out_accuracy_of_learned_models(spark, data_root):
    from tidewire.llm.queries import document_languages, document_toxicity
    sample = os.path.join(data_root, "sf0.1")
    langs = document_languages(spark, sample).filter("held_out").join(spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, rows = langs.selectExpr("avg(int(lang = lang_pred))", "count(*)").first()
    assert right > 0.98 and rows > 1000
    toxic = document_toxicity(spark, sample).filter("held_out").join(spark.read.parquet(f"{sample}/labels.parquet"), "doc_id")
    found, wrong = toxic.selectExpr("avg(predicted) FILTER (WHERE toxic = 1)", "avg(predicted) FILTER (WHERE toxic = 0)").first()
    assert found > 0.8 and wrong < 0.01


def test_toxicity_of_odd_rows(spark):
    labelled = spark.createDataFrame([(i, f"you are a fool{i % 3} number n{i}" if i % 4 == 0 else f"a fine day number n{i}", int(i % 4 == 0)) for i in range(80)], "doc_id long, text string, toxic int")
    model = train_toxicity_model(labelled)
    got = {r.doc_id: r.score for r in score_toxicity(table(spark, ["you are a fool0", "a fine day", *ODD]), model).collect()}
    assert got[0] > 0.7 > 0.5 > got[1] and all(0 <= x <= 1 for x in got.values())
    assert {r.score for r in score_toxicity(table(spark, ODD), train_toxicity_model(labelled.limit(0))).collect()} == {0.5}


def test_url_rules_and_classifier(spark):
    cases = {
        "https://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"), "http://example.net": ("example.net", "", None, "block"),
        "http://x.net/a": ("x.net", "/a", "net/", "block"), "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://www.free-bets.example.com/en/1": ("www.free-bets.example.com", "/en/1", None, "block"),
        "http://therst.example.com/en/1": ("therst.example.com", "/en/1", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), "http://?q": ("", "", None, "allow"), "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow")}
    pages = spark.createDataFrame([(u,) for u in [*cases, None]], "url string").selectExpr("*", "1 AS path")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got.pop(None) == ("", "", None, "allow")
    assert got["http://example.net"][:3] == cases.pop("http://example.net")[:3]
    assert {u: got[u] for u in cases} == cases


def test_url_classifier_reads_the_site_name_of_every_host(spark):
    """Made-up sites, none of which the classifier has learned."""
    blocked = ["www.casino-win.com", "m.free-bets.com", "mega-casino.com", "www.megacasino.net", "m.bet-casino.org", "pills-online.co.uk"]
    allowed = ["www.bookshop-corner.com", "m.train-times.org", "blog.cooking-with-anna.com", "village-bakery.co.uk", "rivertales.net"]
    learned = " ".join(address for address, _ in labelled_addresses())
    assert not any(name in learned for host in blocked + allowed for name in host.split(".") if len(name) > 4)
    pages = spark.createDataFrame([(f"https://{host}/en/1",) for host in blocked + allowed], "url string")
    got = {r.host: r.verdict for r in judge_urls(pages, rules=[]).collect()}
    assert got == dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")


PROSE = "The council met on Monday and spoke for hours about the new bridge. It will open in spring, if all goes well."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("Just text &amp; more", "Just text & more"),
    ("<html><body><nav><a>Home</a></nav><article><h1>T</h1><p>It <b>wor</b>ks,\n well &lt;3.<p>Two<script>x</script></article><footer>c</footer>", "T It works, well <3. Two"),
    ("<div class='menu'>A</div><div class='content'><p>Hello there, this is the text of the page.</p><div class='comments'><p>First!</p></div></div>", "Hello there, this is the text of the page."),
    ("<html><head><meta charset=utf-8><title>T</title><body><article><p>The head has no end tag.</p></article>", "The head has no end tag."),
    ("<head><title>T</title><link rel=x><article><p>Neither has it here.</p></article>", "Neither has it here."),
    ("<head><title>T <b>x<body><article><p>The title has none either.</p></article>", "The title has none either."),
    ("<title>T<article><p>No head, and an open title.</p></article>", "No head, and an open title."),
    (f"<body><h1>Bridge</h1><p>{PROSE}</p><p>See <a>this page</a>.</p></body>", f"Bridge {PROSE} See this page."),
    (f"<body><div><a>Home</a> <a>News</a></div><div><h2>Bridge</h2>{PROSE}<br>Soon.</div><div class='footer'>c</div></body>", f"Bridge {PROSE} Soon."),
    (f"<div class='container'><div class='row'><div class='col-md-8'><h1>Bridge</h1><p>{PROSE}</p></div><div class='col-md-4'><ul><li><a>One</a></li><li><a>Two</a></li></ul></div></div></div>", f"Bridge {PROSE}"),
    ("<body><nav><a>Home</a></nav><footer>c</footer></body>", ""),
    (f"<article><p>{PROSE}</p><textarea>Your view</textarea><select><option>a</select><p>End.</p></article>", f"{PROSE} End."),
    ("<head><title>How <div> works</title><noscript><img src=x><p>n</p></noscript><style>s</style></head><body><main><p>All of the head is hidden.</p></main>", "All of the head is hidden."),
])
def test_main_text(spark, html, text):
    pages = spark.createDataFrame([(1, html)], "page_id int, html string").selectExpr("*", "5 AS text")
    assert extract_main_text(pages).first().text == text


def test_unclosed_elements_take_linear_time():
    started = time.process_time()
    page = Page("<span>x" * 60_000 + "<p><b>y</i>" * 60_000)
    assert len(page.parents) == 300_001 and time.process_time() - started < 30


def test_beliefs_match_enumeration():
    """The messages give the same odds as a sum over all labellings of a small tree."""
    model = TreeModel(labelled_pages())
    page = Page("<div><p>One <b>two</b></p><nav>x</nav></div>")
    n, up, stay = len(page.parents), model.other_to_main, model.main_to_main
    totals = [[0.0, 0.0] for _ in range(n)]
    for labels in itertools.product((0, 1), repeat=n):
        weight = math.exp(model.top * labels[0] + sum(model.odds.get(f, 0.0) for k in range(n) if labels[k] for f in page.features[k]))
        for k in range(1, n):
            main = stay if labels[page.parents[k]] else up
            weight *= main if labels[k] else 1 - main
        for k in range(n):
            totals[k][labels[k]] += weight
    assert model.marginals(page) == pytest.approx([math.log(main / other) for other, main in totals])


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    from corpus_pipeline import run
    rnd = random.Random(8)
    text = lambda: " ".join(f"word{rnd.randint(0, 99999)}" for _ in range(60))
    leaked, copied = text(), text()
    texts = [text(), copied, copied, f"{text()} {leaked} {text()}", None, "123", text()]
    spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in rows) == [0, 1, 6] and all(r.intact for r in rows)
    assert hashlib.sha256(bpe.decode(run(spark, str(tmp_path))).filter("doc_id = 0").first().decoded).digest() == hashlib.sha256(texts[0].encode()).digest()


def test_unlabelled_documents_pass_the_language_stage(spark):
    from corpus_pipeline import keep_known_languages
    rows = [(0, "some words", None, "s", 1), (None, "日本語", None, None, None), (2, None, None, "s", 1), (3, "12 € – 30 €", None, "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert [tuple(r) for r in keep_known_languages(spark, docs, "").collect()] == rows[:2]


def test_pipeline_keeps_clean_documents_with_nulls(spark, tmp_path):
    from corpus_pipeline import run
    rnd = random.Random(12)
    text = lambda: " ".join(f"word{rnd.randint(0, 99999)}" for _ in range(60))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    unlabelled = [(0, text(), None, "s", 1), (1, text(), None, None, 1), (2, text(), None, "s", None), (None, text(), None, "s", 1),
                  (4, None, None, "s", 1), (5, "12 € – 30 €", None, "s", 1)]
    for name, rows, lang in (("none", unlabelled, None),):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([(0, text())], "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        got = run(spark, f"{tmp_path}/{name}").collect()
        assert {r.doc_id for r in got} == {r[0] for r in rows} - {4, 5} and len(got) == len(rows) - 2
        assert {r.lang for r in got} == {lang} and all(r.intact for r in got)


def test_languages_are_counted_by_letters_and_can_be_many(spark):
    """Made-up languages, each with words of its own."""
    model = LanguageModel(["en", "ru"], [["the of and that is with for this " * 50], ["это и на не что он как для " * 50]])
    mixed = "the and that is with for this the of " + "это что как для не он"
    assert identify_languages(table(spark, [mixed]), model, with_spans=False).first().lang_pred == "en"
    rnd = random.Random(2)
    own = [["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)] for _ in range(200)]
    many = LanguageModel([f"l{k:03}" for k in range(200)], [[" ".join(words * 5)] for words in own])
    got = identify_languages(table(spark, [" ".join(words) for words in own]), many).collect()
    assert [r.lang_pred for r in sorted(got, key=lambda r: r.doc_id)] == many.languages


def test_near_copies_of_a_large_group_match_brute_force(spark):
    """Made-up copies that stray from one text by a twentieth to a third of it, so
    that most pairs lie between 0.4 and 0.75."""
    rnd = random.Random(13)
    original = [f"w{k}" for k in range(150)]
    texts = []
    for _ in range(250):
        copy = list(original)
        for _ in range(rnd.randint(1, 10)):
            copy[rnd.randrange(len(copy))] = rnd.choice([f"new{rnd.randint(0, 10 ** 9)}", f"common{rnd.randint(0, 9)}"])
        texts.append(" ".join(copy))
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(texts) - 50
    got = {r.doc_id: r.component_id for r in near_duplicates(table(spark, texts)).collect()}
    assert [got[k] for k in range(len(texts))] == group


def test_documents_that_meet_too_late_in_their_lists_are_no_candidates(spark):
    """Made-up sets: 1 and 2 are near copies, so are 3 and 4; 1 and 3 share one shingle beside the head's."""
    from tidewire.llm.near_duplicates import _below_one_head
    head = list(range(1000, 1100))
    first, second = [*range(30), *range(60, 69)], [*range(30, 50), *range(70, 89)]
    sets = {0: head, 1: head + first + [55], 2: head + first, 3: head + second + [55], 4: head + second}
    members = spark.createDataFrame([(i, 0, i, True) for i in range(1, 5)], "id long, head long, component long, apart boolean")
    found = _below_one_head(members, spark.createDataFrame(list(sets.items()), "id long, shingles array<long>"))
    assert sorted(map(tuple, found.collect())) == [(1, 2), (3, 4)]
