"""Collocations of made-up texts, against a plain count of all phrases."""

import random
import re
from collections import Counter

from tidewire.llm import collocations as co
from tidewire.llm.queries import document_collocations

ODD = [None, "", " \t ", "A b, a\tB. a  b\x0ba b\xa0c", "É é É", "..;!", "日本 語。日本 語", "one\x00two \x1c three"]


def brute_force(rows, top=2000):
    counts, words = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            counts.update((lang or "und", *own[i:i + n]) for n in (1, 2, 3) for i in range(len(own) - n + 1))
    out = []
    for lang in words:
        ranked = []
        for key, a in counts.items():
            if key[0] != lang or len(key) < 3 or a < 10:
                continue
            inside = [f for longer, f in counts.items() if longer[0] == lang and len(longer) > len(key) and f >= 10
                      and any(longer[i:i + len(key) - 1] == key[1:] for i in range(1, len(longer)))]
            if any(100 * f >= 50 * a for f in inside):
                continue
            cuts = [(1_000_000 * a * a // (counts[key[:k + 1]] * counts[(lang, *key[k + 1:])]), k, counts[key[:k + 1]], counts[(lang, *key[k + 1:])])
                    for k in range(1, len(key) - 1)]
            score, _, left, right = min(cuts)
            ranked.append((-score, -a, " ".join(key[1:]).encode(), left, right))
        out += [(lang, k + 1, r[2].decode(), -r[1], r[3], r[4], words[lang], -r[0]) for k, r in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def made_up_rows():
    rnd = random.Random(3)
    word = lambda: rnd.choice(["new", "York", "city", "of", "the", "the", "Hall", "über", "x1", f"w{rnd.randint(0, 60)}"])
    return [(t, None) for t in ODD] + [("".join(word() + rnd.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", new york city "]) for _ in range(rnd.randint(1, 90))),
                                        rnd.choice(["en", "en", "fr", None])) for _ in range(150)]


def test_collocations_match_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS phrase", "'x' AS part")
    expected = brute_force(rows)
    assert len(expected) > 100
    # Few shards need a higher local support than many.
    for parts in (1, 3, 40):
        assert sorted(map(tuple, co.collocations(docs.repartition(parts)).collect())) == expected
    assert sorted(map(tuple, co.collocations(docs, top=5).collect())) == brute_force(rows, 5)


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    """Made-up counts of a corpus that no test could hold."""
    a, left, right = 4_000_000_000_001, 9_000_000_000_003, 7_000_000_000_009
    counted = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, left), ("en", "y", 1, right), ("en", None, 0, 10 ** 14)],
                                    "lang string, phrase string, size int, found long")
    monkeypatch.setattr(co, "frequent_phrases", lambda docs: counted)
    row = co.collocations(spark.createDataFrame([("", "en")], "text string, lang string")).first()
    assert row.score == 1_000_000 * a * a // (left * right) and row.n == 10 ** 14


def test_registered_columns_and_an_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string"
    spark.createDataFrame([(k, "good morning", None) for k in range(10)], schema).write.parquet(f"{tmp_path}/some/documents.parquet")
    rows = document_collocations(spark, f"{tmp_path}/some")
    assert rows.columns == "lang rank phrase a l r n score".split()
    assert [tuple(r) for r in rows.collect()] == [("und", 1, "good morning", 10, 10, 10, 20, 1_000_000)]
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_collocations(spark, f"{tmp_path}/none").collect() == []
