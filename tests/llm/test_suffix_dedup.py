"""Repeated strings on small made-up texts, against plain Python versions."""

import random
from collections import Counter

from tidewire.llm.suffix_dedup import LENGTH, drop_repeated_strings
from tidewire.llm.suffix_merge import Run, common_prefix, merge


def coded(strings):
    shared, tails, before = [], [], b""
    for s in strings:
        shared.append(common_prefix(before, s))
        tails.append(s[shared[-1]:])
        before = s
    return Run(bytes(shared), bytes(map(len, tails)), b"".join(tails))


def test_merge_gives_all_strings_in_order_with_their_common_prefixes():
    rnd = random.Random(1)
    for count in (0, 1, 2, 3, 5, 8, 13):
        runs = [sorted(bytes(rnd.choices(b"\x00ab", k=rnd.randint(0, 9))) for _ in range(rnd.randint(0, 30))) for _ in range(count)]
        merged = list(merge([coded(r) for r in runs]))
        expected = sorted(s for r in runs for s in r)
        assert [m[2] for m in merged] == expected
        assert [m[0] for m in merged[1:]] == [common_prefix(a, b) for a, b in zip(expected, expected[1:])]
        assert Counter(m[1] for m in merged) == Counter({k: len(r) for k, r in enumerate(runs) if r})


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p:p + LENGTH] for d in data for p in range(len(d) - LENGTH + 1))
    for d in data:
        lost = [False] * len(d)
        for p in range(len(d) - LENGTH + 1):
            if seen[d[p:p + LENGTH]] > 1:
                lost[p:p + LENGTH] = [True] * LENGTH
        spans = sum(now and not before for now, before in zip(lost, [False, *lost]))
        yield bytes(b for b, gone in zip(d, lost) if not gone), len(d), sum(lost), spans


def made_up_texts():
    rnd = random.Random(5)

    def prose(n):
        return "".join(rnd.choice("abcdefghij é\n\x00") for _ in range(n))

    shared = [prose(n) for n in (150, 190, 198, 199, 200, 201, 230, 300, 420, 1500)]
    texts = [None, "", "short", "a" * 199, "b" * 200, "c" * 201, "é" * 3000, "xyz" * 400, shared[-1], shared[-1]]
    for _ in range(60):
        parts = []
        for _ in range(rnd.randint(1, 5)):
            piece = rnd.choice(shared)
            cut = rnd.randint(0, 60)
            parts += [prose(rnd.randint(0, 150)), piece[cut:] if rnd.random() < 0.5 else piece[:len(piece) - cut]]
        texts.append("".join(parts))
    return texts


def test_repeated_strings_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS key", "'x' AS kept")
    for spread in (1, 7):
        rows = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in drop_repeated_strings(docs.repartition(spread)).collect()}
        assert [rows[k] for k in range(len(texts))] == list(brute_force(texts))


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    text = made_up_texts()[-1] + "some end of its own"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    rows = drop_repeated_strings(docs).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in rows) == sorted(
        [(1, len(text.encode()), len(text.encode()))] * 2 + [(0, len(text.encode()), len(text.encode())), (2, 0, 0)])
    assert drop_repeated_strings(docs.limit(0)).collect() == []
