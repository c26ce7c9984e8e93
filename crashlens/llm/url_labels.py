"""A small labelled table of invented web addresses for the address model.

Every address joins a telling word to neutral ones by the same patterns, so
that only the word tells whether to block it.  Language codes, numbers and
endings occur with both labels alike.  Names made of common syllables are
allowed too, since a name that says nothing is no reason to block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Words of gambling, advertising, spam, adult and piracy sites.
BLOCK = (
    "ads adserver banner bet bets betting bingo bonus cams cash casino cheap clicks crack credit dating deals escort gamble hot jackpot "
    "keygen loan loans lottery lucky nude payday pills poker popup porn prize promo replica roulette sex slots spam torrent tracker viagra "
    "warez win winner xxx"
).split()
#: Words of sites worth reading.
ALLOW = (
    "academy archive art biology blog books bridge chess church city college cooking council docs farm film forum garden health history "
    "journal kitchen law library magazine maps museum music nature news ocean paper park physics poems radio recipes research school "
    "science sport stories theatre town travel university weather wiki"
).split()
ENDINGS, LANGUAGES = ("com", "net", "org", "info", "example.net"), ("en", "de", "fr", "es", "it")
NEUTRAL = ("online", "page", "my", "world", "24", "top")
SYLLABLES = "al an ar be con da der el en er for go ha in ing is ka la le ly man men mo na nor on or pa per re ri ron sa ser sh son ta ten th the ti tion to un ver wa".split()
#: Allowed names made of syllables.
NAMES = 3000


def labelled_addresses() -> list[tuple[str, int]]:
    """Pairs of host with path, and 1 for those to block."""
    rows = []
    for blocked, words in ((1, BLOCK), (0, ALLOW)):
        for k, word in enumerate(words):
            for n, (ending, language) in enumerate(zip(ENDINGS, LANGUAGES[k % 5 :] + LANGUAGES[: k % 5])):
                other, number = NEUTRAL[(k + n) % len(NEUTRAL)], (37 * k + 11 * n) % 500
                rows += [
                    (f"{word}.{ending}/{language}/{number}", blocked),
                    (f"{other}{word}.{ending}/{language}/{other}", blocked),
                    (f"{word}-{other}.{ending}/", blocked),
                    (f"www.{other}.{ending}/{language}/{word}/{number}", blocked),
                ]
    for k in range(NAMES):
        name = "".join(SYLLABLES[k * step // 7 % len(SYLLABLES)] for step in (7, 11, 29)[: 2 + k % 2])
        start = ("", "www.", "m.", "blog.")[k % 4]
        rows.append((f"{start}{name}.{ENDINGS[k % 5]}/{LANGUAGES[k // 5 % 5]}/{k % 500}", 0))
    return rows


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The table as rows (address, blocked)."""
    return spark.createDataFrame(labelled_addresses(), "address string, blocked int")
