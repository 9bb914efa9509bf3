"""Document quality by weak supervision: heuristic rules vote, and their
estimated accuracies weigh the votes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.session import materialize

ROUNDS = 50
MIN_WORDS = 50
#: Share of documents taken to be good.  Votes alone cannot tell it: where most
#: documents draw the same votes, an estimated share runs to 0 or 1.
GOOD_SHARE = 0.7
#: Each rule: what a good document looks like, and what a bad one looks like.
#: Where neither or both hold, the rule abstains.
RULES = {
    "word_length": ("word_chars BETWEEN 3 * n_words AND 9 * n_words", "word_chars < 2 * n_words OR word_chars > 14 * n_words"),
    "symbols": ("20 * n_symbols <= n_words", "5 * n_symbols >= n_words"),
    "shouting": ("8 * n_capitals <= word_chars", "3 * n_capitals >= word_chars"),
    "exclamation": ("20 * n_exclamations <= n_words", "4 * n_exclamations >= n_words"),
    "repeated_words": ("5 * n_repeat_words <= n_words", "3 * n_repeat_words >= n_words"),
    "repeated_lines": ("n_dup_lines = 0", "3 * n_dup_lines >= n_lines"),
}

_PRIOR = math.log(GOOD_SHARE / (1 - GOOD_SHARE))


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts that the rules read, one row per document.

    Words are runs of characters other than white space (0x20, 0x09-0x0D).
    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice in the text.  A null text has no word and one line.
    """
    text = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    bare = r"btrim(text, ' \t\n\u000b\u000c\r')"
    words = text.selectExpr(
        "doc_id", "text", rf"CASE WHEN {bare} = '' THEN CAST(array() AS ARRAY<STRING>) ELSE split({bare}, '[ \\t-\\r]+') END AS words",
        r"filter(split(text, '\n'), line -> btrim(line, ' \t\n\u000b\u000c\r') != '') AS lines")
    windows = words.selectExpr(
        "doc_id", "CAST(size(words) AS BIGINT) AS n_words",
        "CAST(char_length(array_join(words, '')) AS BIGINT) AS word_chars",
        "CAST(char_length(regexp_replace(text, '[^#*$%&|<>]+', '')) AS BIGINT) AS n_symbols",
        "CAST(char_length(text) - char_length(replace(text, '!', '')) AS BIGINT) AS n_exclamations",
        "CAST(char_length(regexp_replace(text, '[^A-ZÀ-ÖØ-ÞΑ-ΩА-Я]+', '')) AS BIGINT) AS n_capitals",
        "CAST(size(lines) AS BIGINT) AS n_lines",
        "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT) AS n_dup_lines",
        """CASE WHEN size(words) < 3 THEN CAST(array() AS ARRAY<BIGINT>)
                ELSE transform(slice(words, 1, size(words) - 2), (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2)))
                END AS windows""")
    ordered = windows.selectExpr(
        "* EXCEPT (windows)",
        """CASE WHEN size(array_distinct(windows)) = size(windows) THEN NULL
                ELSE sort_array(transform(windows, (h, i) -> struct(h, i))) END AS ordered""")
    repeated = ordered.selectExpr(
        "* EXCEPT (ordered)",
        """sort_array(transform(filter(ordered, (x, k) -> x.h = get(ordered, k - 1).h OR x.h = get(ordered, k + 1).h),
                                x -> x.i)) AS places""")
    return repeated.selectExpr(
        "* EXCEPT (places)",
        """CAST(coalesce(aggregate(transform(places, (p, k) -> least(3, coalesce(get(places, k + 1) - p, 3))),
                                   0, (n, x) -> n + x), 0) AS BIGINT) AS n_repeat_words""")


def vote_weights(votes: DataFrame, rules: list[str]) -> dict[str, tuple[float, float]]:
    """The log-odds of a good document that each rule's good and bad votes add,
    by expectation-maximisation.

    ``votes`` has one column per rule: 1 for good, -1 for bad, 0 for an
    abstention, which adds nothing.  Only the counts of vote patterns leave
    Spark, at most three to the power of the number of rules.  A rule's votes
    never count against their own meaning.
    """
    patterns = [([row[r] for r in rules], row["n"]) for row in votes.groupBy(*rules).agg(F.count("*").alias("n")).collect()]
    total = sum(n for _, n in patterns)
    weights = [(0.5, -3.0)] * len(rules)
    for _ in range(ROUNDS if total else 0):
        odds = [_PRIOR + sum(w[v < 0] for v, w in zip(cast, weights) if v) for cast, _ in patterns]
        good = [1 / (1 + math.exp(-min(max(x, -30), 30))) for x in odds]
        n_good = sum(g * n for g, (_, n) in zip(good, patterns))
        for k in range(len(rules)):
            weigh = []
            for vote in (1, -1):
                with_good = sum(g * n for g, (cast, n) in zip(good, patterns) if cast[k] == vote)
                with_any = sum(n for cast, n in patterns if cast[k] == vote)
                weigh.append(math.log((with_good + 0.1) / (n_good + 1)) - math.log((with_any - with_good + 0.1) / (total - n_good + 1)))
            weights[k] = (max(weigh[0], 0.0), min(weigh[1], 0.0))
    return dict(zip(rules, weights))


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Text statistics, each document's probability of being good, and whether
    to keep it.

    ``base_failed`` marks texts of fewer than 50 words, or with more than half
    of their words in repeated windows; they are never kept and take no part in
    estimating the rules.  Of the others, those with a ``quality`` of at least
    0.5 are kept.  An empty table gives an empty result.
    """
    counted = materialize(text_statistics(docs, id_column, text_column))
    judged = counted.withColumns({
        f"vote_{rule}": F.expr(f"CASE WHEN ({good}) AND NOT ({bad}) THEN 1 WHEN ({bad}) AND NOT ({good}) THEN -1 ELSE 0 END")
        for rule, (good, bad) in RULES.items()
    }).withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > 50 * n_words"))
    weights = vote_weights(judged.filter("NOT base_failed"), [f"vote_{rule}" for rule in RULES])
    odds = sum((F.when(F.col(rule) > 0, up).when(F.col(rule) < 0, down).otherwise(0.0) for rule, (up, down) in weights.items()),
               F.lit(_PRIOR))
    return judged.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
