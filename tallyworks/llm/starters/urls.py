"""Synthetic labelled URLs."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.frames import literal_rows
from tallyworks.llm.starters.prose import word

# Keywords for sites to exclude from a corpus: gambling, drug shops, adult, advertising, spam and piracy.
_BLOCKED_TOPICS = (
    "casino poker slots bet bets betting jackpot roulette lottery gambling",
    "pills viagra cialis meds steroids rx",
    "adult porn xxx sex escort nude camgirls",
    "ads adserver banners popup tracker clicks affiliate",
    "spam linkfarm backlinks doorway giveaway prizes payday",
    "warez keygen cracked torrent",
)

# Words that are common on such sites but are no reason to block on their own.
_SPAM_WORDS = "best buy cheap easy fast free hot live now online top win".split()

_BENIGN_WORDS = """
    about academy archive art article books city community cooking culture daily docs education energy family farm
    film food forum garden guide health history home institute journal kitchen learn library local magazine maps
    museum music nature news open photo physics press recipes report research review school science shop society
    software sport story studio tech times travel university weather wiki world
""".split()

_SUBDOMAINS = ("", "", "www.", "www.", "m.", "blog.", "en.")
_DOMAINS = ("example", "test", "example.com", "example.org", "example.net")
_SECTIONS = ("", "", "/en", "/de", "/fr", "/es", "/index", "/post")


def _generate_url(rng: Random) -> tuple[str, bool]:
    def sample_word() -> str:
        return rng.choice(
            [
                rng.choice(_BENIGN_WORDS),
                rng.choice(_BENIGN_WORDS),
                rng.choice(_SPAM_WORDS),
                word(rng),
                word(rng, 2),
            ]
        )

    site = [sample_word() for _ in range(rng.randint(1, 2))]
    slug = [sample_word() for _ in range(rng.randint(0, 2))]
    blocked = rng.random() < 0.4
    topic = rng.choice(_BLOCKED_TOPICS).split()
    if blocked:
        for words in rng.choice([[site], [site], [slug], [site, slug]]):
            words[:1] = rng.sample(topic, rng.randint(1, 2))
            rng.shuffle(words)
    host = f"{rng.choice(_SUBDOMAINS)}{rng.choice(['-', '-', '']).join(site)}.{rng.choice(_DOMAINS)}"
    page = rng.choice("-/").join(
        slug + [str(rng.randrange(10_000))] * rng.randint(0, 1)
    )
    return (
        f"https://{host}{rng.choice(_SECTIONS)}/{page}{rng.choice(['', '', '/', '.html', '.php'])}",
        blocked,
    )


def labelled_urls(spark: SparkSession, count: int = 6000, seed: int = 0) -> DataFrame:
    """Generate blocked URLs with a blocked topic in the host or path, and allowed URLs of benign or random words."""
    rng = Random(seed)
    return literal_rows(
        spark, "url STRING, blocked BOOLEAN", (_generate_url(rng) for _ in range(count))
    )
