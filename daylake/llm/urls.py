"""Allow or block web pages by their address.

Explicit rules decide first. Addresses without a rule are judged by a logistic regression on
hashed character n-grams of host and path, trained from a small table of labelled sites and sections.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.blocks import read_table

#: Hosts and sections with a fixed verdict. A rule covers its host, all subdomains, and paths that begin with its own.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: Site names in the manner of unwanted pages (made up), and of well-known ordinary ones, to train the default model.
UNWANTED = """
    luckycasino casinoroyale777 vegas-casino-online slotmachines jackpotslots freespins pokerstarsbonus onlinepoker sportbet
    betting-tips bet365bonus bookmaker-odds viagra-online cialis-shop cheapviagra pharmacy-no-prescription weightlosspills steroids-shop
    pornvideos freeporn xxxmovies sexcam livesexchat hotgirls-naked nudecams adultdating escort-girls hentaitube milfporn
    adserver adclick popunder clicktrack trackingads doubleads bannerads affiliate-clicks spamlinks buybacklinks linkfarming seo-backlinks
    paydayloan instantloans fastcash-loans getrichquick earnmoneyfast bitcoin-doubler cryptogiveaway freegiftcards winaprize prizewinner
    replicawatches fakerolex cheapjerseys crackedsoftware keygens warezdownload torrentcracks essaywriters-cheap
""".split()
ORDINARY = """
    wikipedia wikimedia nasa bbc nytimes theguardian reuters python apache kernel debian ubuntu mozilla github gitlab stackoverflow
    arxiv nature sciencemag plos mit stanford harvard oxford cambridge ethz tokyo archive gutenberg loc europa un who unesco redcross
    weather meteo nhs cdc imdb spotify netflix booking openstreetmap michelin lonelyplanet allrecipes chefkoch goodreads duolingo
    coursera khanacademy ted lemonde elpais spiegel zeit corriere asahi yomiuri aftenposten svt dw france24 npr pbs
    ikea lego sony samsung toyota siemens bosch nestle adidas decathlon airbus lufthansa sbb bahn sncf museum library university school
    hospital theatre garden travel history music chess farming printing additions assessment sexton essex middlesex adelaide trackfield
""".split()
#: Sections that each site is trained with, whatever it is, and those of unwanted pages that even an ordinary host may hold.
SECTIONS = ("/", "/about", "/en/", "/2024/05/article.html")
UNWANTED_SECTIONS = ("/casino/free-spins", "/porn/videos", "/viagra/buy-cheap", "/poker/bonus", "/xxx/movies", "/payday-loans/apply")

#: An address is blocked when it is at least this likely to be unwanted.
BLOCK_FROM = 0.5
#: Log odds of an address of which the model knows nothing: most sites are ordinary.
PRIOR = -1.5

_SIZE = 1 << 14
_DIGITS = re.compile("[0-9]+")


#: Names before a country's that say what kind of body a site belongs to, not which.
_KINDS = {"co", "com", "org", "net", "ac", "edu", "gov", "go", "or", "ne", "gob"}


def _features(host: str, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 3- to 5-character pieces of the host's own names and of the path, and their weights.

    Endings such as `.org` and `.co.uk` and a leading `www` go; digits count as alike. Host
    and path have fixed shares, so a long path doesn't outweigh the host.
    """
    names = host.split(".")
    names = names[:-1] or names
    names = names[:-1] if len(names) > 1 and names[-1] in _KINDS else names
    names = names[1:] if len(names) > 1 and names[0] == "www" else names
    texts = "^" + "^".join(names) + "^", "/" + _DIGITS.sub("0", path) + "$"
    found = [np.unique([zlib.crc32(t[i : i + n].encode()) % _SIZE for n in (3, 4, 5) for i in range(max(1, len(t) - n + 1))])
             for t in texts]
    sizes = [len(f) for f in found]
    return np.concatenate(found), np.repeat([1.0, 0.5], sizes) / np.sqrt(np.repeat(sizes, sizes))


@dataclass(frozen=True)
class AddressModel:
    weights: np.ndarray
    bias: float

    def probability(self, host: str, path: str) -> float:
        """How likely an address is unwanted."""
        found, shares = _features(host, path)
        return float(1 / (1 + np.exp(-self.bias - self.weights[found] @ shares)))


def train(labelled: list[tuple[str, str, int]], rounds: int = 250, penalty: float = 3e-4) -> AddressModel:
    """Logistic regression by gradient steps over a small table of (host, path, unwanted)."""
    rows = np.zeros((len(labelled), _SIZE), np.float32)
    for row, (host, path, _) in zip(rows, labelled):
        found, shares = _features(host, path)
        np.add.at(row, found, shares)
    truth = np.array([label for *_, label in labelled], np.float32)
    used = np.flatnonzero(rows.any(axis=0))
    rows, weights = rows[:, used], np.zeros(len(used), np.float32)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-rows @ weights - PRIOR)) - truth
        weights -= 6 * (rows.T @ error / len(rows) + penalty * weights)
    full = np.zeros(_SIZE, np.float32)
    full[used] = weights
    return AddressModel(full, PRIOR)


def labelled_addresses() -> list[tuple[str, str, int]]:
    """Every site with every common section, so that a section says nothing about a site; and the unwanted sections."""
    table = [(f"{site}.test", section, label) for sites, label in ((UNWANTED, 1), (ORDINARY, 0)) for site in sites for section in SECTIONS]
    return table + [(f"{site}.test", section, 1) for i, site in enumerate(ORDINARY) for section in UNWANTED_SECTIONS[i % 3 :: 3]]


@lru_cache(maxsize=1)
def default_model() -> AddressModel:
    return train(labelled_addresses())


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers an address, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the last that fits wins
        name, _, section = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{section}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_addresses(pages: DataFrame, rules: dict[str, str] = RULES, model: AddressModel | None = None) -> DataFrame:
    """Host, path, rule and verdict of each page's address.

    `pages` has `page_id` and `url`; other columns are ignored and repeated rows are kept. An
    address that is null or has no `://` has an empty host and path, and nothing to block it for.
    """
    model = model or default_model()

    @F.pandas_udf("double")
    def unwanted(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([model.probability(h, p) if h else 0.0 for h, p in zip(hosts, paths)], dtype=float)

    parts = r"://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce("url", F.lit(""))
    cut = pages.select("page_id", F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()).alias("host"),
                       F.regexp_extract(url, parts, 2).alias("path"))
    ruled = cut.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map()
    undecided = F.when(F.col("rule").isNull(), F.col("host")).otherwise("")
    free = F.when(unwanted(undecided, "path") >= BLOCK_FROM, "block").otherwise("allow")
    return ruled.withColumn("verdict", F.coalesce(F.element_at(verdicts, F.col("rule")), free))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    return judge_addresses(read_table(spark, sf_dir, "pages"))
