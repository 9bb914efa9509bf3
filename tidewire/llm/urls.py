"""Allow or block urls, by rules and by a classifier for the rest."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = 1 << 14
STEPS = 300
#: ``(host and path, verdict)``: holds for the host and all its subdomains,
#: where the path starts alike.  The longest rule that fits decides.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: Made-up sites and paths that a text corpus does not want, and ordinary ones.
BLOCKED = """casino-online/play/ best-casino/bonus grandcasino/en/77 casinoroyal/slots luckyslots/en/1299 slots-vegas/spin bets-now/live
sports-bets/en/5 betwinner/odds bestbets/de/8 online-betting/match poker-room/en/10 pokerstar/table win-money/prize winbig/jackpot
jackpot-city/es/4 free-money/now freeprizes/claim free-iphone/win buy-pills/shop pills-shop/de/8 dietpills/order cheapmeds/en/31.html
cheap-loans/apply cheap-viagra/buy viagra-store/fr/2 paydayloans/fast fast-cash/en/12 replica-watches/sale cheapwatches/en/3 xxx-adult/cam
live-adult/fr/3 adultvideos/en/12 adult-chat/join sexcams/live hot-sex/video porntube/watch xxxmovies/en/9 escort-girls/es/71 track-ads/pixel
ad-click/banner adserver/click?id=1 ads-network/en/9 popads/serve clicktracker/r tracking-pixel/en/4 link-farm/page/2 seo-spam/links
spamlinks/en/6 buy-backlinks/order content-farm/en/88 article-spam/es/6 torrent-free/crack warez-x/keygen crackedgames/download
free-keygen/en/15.html""".split()
ALLOWED = """news/en/1299/ daily-news/world/2024 gardening/en/5 citylibrary/books/31.html university/research museum/fr/12 recipes/bread
weather/en/77 encyclopedia/wiki/River software-docs/manual history-notes/en/4 science/de/8 city-council/minutes theatre/season/2
mountain-hiking/routes language-school/es/71 thornton/en/3 redstone/en/9 ionianhearth/fr/3 world-atlas/en/10 northern-line/de/24
leatherwork/en/88?page=2 another-day/en/15.html gathering/es/6#top stonehand/en/1 parliament/debates open-data/tables railway/timetable
poetry/poems/7 chess-club/games hospital/departments farmersmarket/en/12 spanish-lessons/es/4 track-and-field/results windmill/fr/2
adulteducation/courses freedom-press/en/31.html cheese-makers/order bettertomorrow/en/6 linkedhistory/page/2 advent-calendar/december
astronomy/stars birdwatching/en/9 botanic-garden/plants bridge-builders/en/8 cathedral/visit choir-music/concerts coastguard/en/2
cookingschool/lessons cycling-routes/de/5 dentist-hill/contact earth-sciences/papers electric-trains/en/3 fireservice/advice
fishing-village/fr/7 forestry/en/4 geology-today/rocks handwriting/letters harbour-town/es/2 knitting/patterns lighthouse/en/71
literature/authors mathematics/proofs mother-tongue/words observatory/de/3 orchestra/season oldmaps/en/10 philosophy/essays
primary-school/parents riverside/en/5 small-theatre/plays statistics/en/2024 teachers/handbook thinkers/en/12 translation/fr/8
village-hall/events volunteers/join weekend-walks/en/6 woodwork/benches youth-orchestra/tour""".split()
_BEFORE = ["", "www.", "m.", "blog."]
_ENDINGS = [".com", ".net", ".org", ".info", ".co.uk", ".de", ".fr"]


def labelled_addresses() -> list[tuple[str, int]]:
    """The made-up sites as ``host/path`` and 1 for blocked.  Both kinds take turns
    with the same subdomains and endings, so that only names and paths tell them apart."""
    addresses = []
    for blocked, sites in ((1, BLOCKED), (0, ALLOWED)):
        for k, (name, _, path) in enumerate(site.partition("/") for site in sites):
            addresses += [(f"{_BEFORE[j % 4]}{name}{_ENDINGS[j % 7]}/{path}", blocked) for j in (k, k + 9)]
    return addresses


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path, without query and fragment.
    A url that is null or has no ``://`` has neither."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(F.regexp_extract(rest, r"^[^?#]*", 0), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.substring(
        rest, F.length(host) + 1, F.length(rest))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, or null."""
    fits = [F.when((F.concat(F.lit("."), host).endswith("." + rule.partition("/")[0])) & path.startswith("/" + rule.partition("/")[2]), F.lit(rule))
            for rule, _ in sorted(rules, key=lambda r: -len(r[0]))]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _grams(host: str, path: str) -> Iterator[int]:
    for text in (f"^{host}$", f"{path}$"):
        mark = text[:1] if text[:1] == "^" else "/"
        for size in (3, 4, 5):
            for at in range(len(text) - size + 1):
                yield crc32(f"{mark}{text[at:at + size]}".encode()) % FEATURES


def train_url_model(labelled: list[tuple[str, str, int]]) -> tuple[float, np.ndarray]:
    """Logistic regression on hashed character n-grams of ``(host, path, blocked)``
    rows: the bias and a weight per feature."""
    rows = np.zeros((len(labelled), FEATURES), np.float32)
    for row, (host, path, _) in zip(rows, labelled):
        row[list(_grams(host, path))] = 1
        row /= np.sqrt(max(row.sum(), 1))
    labels = np.array([blocked for *_, blocked in labelled], np.float32)
    bias, weights = 0.0, np.zeros(FEATURES, np.float32)
    for _ in range(STEPS):
        error = 1 / (1 + np.exp(-(rows @ weights + bias))) - labels
        weights -= 2.0 * (error @ rows / max(len(rows), 1) + 1e-4 * weights)
        bias -= 0.5 * float(error.mean()) if len(rows) else 0.0
    return bias, weights


def _split(address: str) -> tuple[str, str]:
    host, _, path = address.partition("/")
    return host, "/" + path.partition("?")[0].partition("#")[0]


def judge_urls(pages: DataFrame, url_column: str = "url", rules: list[tuple[str, str]] | None = None,
               labelled: list[tuple[str, int]] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest that fits, else null),
    ``verdict`` (``allow`` or ``block``) and ``blocked_score``.

    Where no rule fits, the classifier decides, trained on ``labelled``: pairs of
    an address ``host/path`` and 1 for blocked.  It reads the whole host.  A url
    without a host has a score of 0 and is allowed.  Columns named like an added
    one are replaced.
    """
    rules = RULES if rules is None else rules
    labelled = labelled_addresses() if labelled is None else labelled
    bias, weights = train_url_model([(*_split(address), blocked) for address, blocked in labelled])

    @F.pandas_udf(T.DoubleType())
    def score(host: pd.Series, path: pd.Series) -> pd.Series:
        scores = []
        for name, rest in zip(host, path):
            found = list(set(_grams(name, rest)))
            scores.append(1 / (1 + np.exp(-(bias + weights[found].sum() / np.sqrt(max(len(found), 1))))) if name else 0.0)
        return pd.Series(scores, dtype="float64")

    host, path = host_and_path(F.col(url_column))
    judged = pages.withColumns({"host": host, "path": path})
    judged = judged.withColumns({"rule": matching_rule(F.col("host"), F.col("path"), rules), "blocked_score": score("host", "path")})
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules], F.lit(None).cast("string"))
    return judged.withColumn("verdict", F.coalesce(by_rule, F.when(F.col("blocked_score") >= 0.5, "block").otherwise("allow")))
