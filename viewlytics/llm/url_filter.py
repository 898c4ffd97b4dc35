"""Decide by a page's address whether it belongs in a training corpus.

Rules that name a host and a path come first; the longest one that fits decides. Every other address is judged by a
logistic regression on hashed character n-grams of host and path. It learns from a small table of labelled addresses,
so it knows words that operators of junk sites like in their names, and nothing about a page's content.

A null address, or one without ``://``, has an empty host and path; no rule fits it and it is allowed. Addresses may be
of any length. Repeated rows, other columns and an empty table need no care. All of it runs in Spark's own functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"
GRAMS = (3, 4, 5)
FEATURES = 1 << 16


@dataclass(frozen=True)
class Rule:
    """``verdict`` for ``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (Rule(BLOCK, "net"), Rule(ALLOW, "example.net", "/en/"), Rule(BLOCK, "example.com", "/de/"), Rule(ALLOW, "org", "/fr/"))

# Made-up addresses of the kinds of sites that corpora leave out: gambling, pills, adult sites, advertising servers, link
# farms, pirated software, loans.
BLOCKED_HOSTS = """
casino-royal bestcasino.example onlinecasino live-casino slots-casino megacasino.example casinobonus crypto-casino
bets-today sport-bets freebets betting-tips onlinebets.example bet-win luckybet poker-win pokerstar.example free-spins
jackpot-slots win-jackpot winbig.example lotto-win win-cash free-win
pills-online cheap-meds buy-pills dietpills.example pills-shop cheap-viagra viagra-store cialis-cheap cheap-pharma rxpills
adult-video adultdating.example adult-cams xxx-tube xxxvideos.example free-xxx porn-hd freeporn.example sexcams hot-sex
ads-server ads.media.example adserver click-ads popads.example track-click tracking-pixel clicktrack.example ads-network
adtrack banner-ads affiliate-track
spam-links spamblog.example link-farm linkfarm.example seo-farm backlink-farm seo-spam buy-backlinks content-farm
warez-crack crack-keygen.example free-warez torrent-free serial-keygen
payday-loans cheap-loans.example fast-cash-loans free-iphone free-followers cheap-replica replica-watches cheap-rolex
viagra-online roulette.example slots-games cams-live bookmaker-bets tablets-pills.example warez-downloads sexy-girls
""".split()

# Made-up addresses of ordinary sites.
ALLOWED_HOSTS = """
library university.example history-museum science-today news dailynews.example weather-report city-council wikipedia
encyclopedia.example dictionary recipes garden-club cooking.example travel-notes mountain-hiking railway-times
books bookshop.example poetry philosophy.example mathematics physics-lab chemistry biology.example astronomy archive
forum community.example open-source docs developer.example code-review linux-users database-notes tutorials
school highschool.example kindergarten health-service hospital.example medicine-journal nursing dentist
football chess-club.example tennis athletics cycling.example swimming running-club
music orchestra.example theatre cinema-review painting photography.example architecture
government parliament.example court-records tax-office statistics.example census election-results
farmers-market bakery.example coffee-house restaurant hotel-garni.example station airport-guide
insurance bank.example accounting law-firm engineering.example construction furniture bicycle-repair
radio television.example magazine weekly-letter interviews.example essays stories children
trees birds.example rivers oceans geology.example climate energy-report solar
anderson martin.example schmidt garcia.example dupont rossi novak.example johnson-family petersen yamamoto
""".split()

# Parts that both kinds of addresses share, so that the model learns nothing from them.
_PREFIXES = ("", "www.", "m.", "blog.")
_ENDINGS = (".example.com", ".example.org", ".example.net")
_PATHS = ("/", "/en/1204", "/de/87.html", "/fr/3391/", "/es/560", "/index.html", "/a/b", "")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The table of labelled addresses: url, label (1 for those to block)."""
    rows = []
    for label, hosts in ((1.0, BLOCKED_HOSTS), (0.0, ALLOWED_HOSTS)):
        for i, host in enumerate(hosts):
            prefix, path = _PREFIXES[i % len(_PREFIXES)], _PATHS[i % len(_PATHS)]
            rows.append((f"https://{prefix}{host.removesuffix('.example')}{_ENDINGS[i % len(_ENDINGS)]}{path}", label))
    return spark.createDataFrame(rows, "url string, label double").coalesce(1)


def with_parts(urls: DataFrame) -> DataFrame:
    """Adds ``host`` (ASCII letters in lower case) and ``path`` of ``url``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumn("host", host).withColumn("path", F.regexp_extract(url, pattern, 2))


def _grams() -> Column:
    """Character n-grams of host and path, each with a letter that says where it is from."""
    def of(text: Column, mark: str) -> list[Column]:
        # A match that only looks ahead moves on by one character, so this gives every n-gram.
        return [F.transform(F.regexp_extract_all(text, F.lit(rf"(?s)(?=(.{{{n}}}))"), F.lit(1)),
                            lambda gram: F.concat(F.lit(mark), gram)) for n in GRAMS]

    return F.concat(*of(F.concat(F.lit("."), "host", F.lit(".")), "h"), *of(F.col("path"), "p"))


def fit(labelled: DataFrame, strength: float = 0.002) -> PipelineModel:
    """Learn from ``labelled`` (url, label), a table small enough for one task. ``strength`` is that of the L2 penalty."""
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    ready = hashed.transform(with_parts(labelled).withColumn("grams", _grams())).select("features", "label").cache()
    model = LogisticRegression(regParam=strength, standardization=False, maxIter=50).fit(ready)
    ready.unpersist()
    return PipelineModel([hashed, model])


def judge(pages: DataFrame, model: PipelineModel, rules: Sequence[Rule] = RULES, threshold: float = 0.5) -> DataFrame:
    """For each row of ``pages`` (page_id, url): page_id, host, path, rule, verdict, score.

    ``rule`` names the longest of ``rules`` that fits and gives the verdict. Where it is null, the address is blocked if
    ``score``, the model's probability, is above ``threshold``.
    """
    host, path = F.col("host"), F.col("path")
    longest = sorted(rules, key=lambda rule: (-len(rule.name), rule.name))
    fitting = F.coalesce(*[F.when(rule.fits(host, path), F.struct(
        F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))) for rule in longest],
        F.lit(None).cast("struct<name:string,verdict:string>"))
    read = with_parts(pages.select("page_id", "url")).withColumn("rule", fitting).withColumn("grams", _grams())
    score = F.when(host != "", vector_to_array("probability")[1]).otherwise(0.0)
    return model.transform(read).withColumn("score", score).select(
        "page_id", "host", "path", F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)).alias("verdict"), "score")
