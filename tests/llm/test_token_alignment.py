"""Aligned tokens of made-up texts, against plain loops over byte ranges."""

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidewire.llm.queries import aligned_tokens
from tidewire.llm.token_alignment import align_tokens

TEXTS = [None, "", " ", "one", "The tokens of two tokenizers.", "  two  spaces\n\nand\ttabs ", "é日本🙂 naïve ́", "<|endoftext|> <s> <0x41>", "▁not a space", "ｆｕｌｌ",
         "a​b \xa0 c", "x\x00y \x1c z", "same text again", "same text again", "aaaa" * 700]


def spans(ids, spelled):
    at, out = 0, []
    for number in ids:
        out.append((at, at + len(spelled(number)), number))
        at = out[-1][1]
    return out


def brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in shown)}
    spell_a = lambda k: bytes(byte_of[c] for c in a.id_to_token(k))
    spell_b = lambda k: bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
    sides = []
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        fits = all(b"".join(map(spell, own)) == (" " + text).encode() for own, spell in zip(ids, (spell_a, spell_b))) if text else False
        sides.append((spans(ids[0], spell_a), spans(ids[1], spell_b)) if fits else ([], []))
    links = [[(x[2], y[2]) for x in left for y in right if x[0] < y[1] and y[0] < x[1]] for left, right in sides]
    counts = Counter(pair for own in links for pair in own)
    top = Counter()
    for (_, y), n in counts.items():
        top[y] = max(top[y], n)
    rows = []
    for (left, right), own in zip(sides, links):
        cuts = sorted({x[1] for x in left} & {y[1] for y in right})
        groups = [[[str(t[2]) for t in side if low < t[1] <= high] for side in (left, right)] for low, high in zip([0, *cuts], cuts)]
        text = ";".join(",".join(g[0]) + "|" + ",".join(g[1]) for g in groups)
        rows.append((len(left), len(right), len(cuts), len(own), sum(counts[p] == top[p[1]] for p in own), sum(counts[p] for p in own),
                     hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return rows, counts


def test_alignment_matches_brute_force(spark):
    rnd = random.Random(6)
    texts = TEXTS + [" ".join(rnd.choice(["token", "Tokenizer", "alignment,", "über", "12345", "x-y", "\n", "日本語"]) for _ in range(rnd.randint(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS block", "1 AS pairs")
    expected, counts = brute_force(texts)
    for parts in (1, 5):
        documents, pairs = align_tokens(docs.repartition(parts))
        got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in documents.collect()}
        assert [got[k] for k in range(len(texts))] == expected
        assert {(r.a, r.b): r.linked for r in pairs.collect()} == counts
    assert sum(row[0] > 0 for row in expected) > 60


def test_registered_columns_repeated_rows_and_an_empty_table(spark, tmp_path):
    schema = "doc_id long, text string"
    spark.createDataFrame([(1, "same"), (1, "same"), (None, "same"), (2, None)], schema).write.parquet(f"{tmp_path}/some/documents.parquet")
    rows = aligned_tokens(spark, f"{tmp_path}/some")
    assert rows.columns == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in rows.collect()) == [(0, 1, 3), (1, 1, 3), (1, 1, 3), (2, 0, 0)]
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert aligned_tokens(spark, f"{tmp_path}/none").collect() == []
