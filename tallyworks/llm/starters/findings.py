"""Synthetic labelled findings for secret scanning."""

import string
import uuid
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.frames import literal_rows
from tallyworks.llm.secret_scan import DICTIONARY
from tallyworks.llm.starters.prose import generate_sentence, word

_HEX = "0123456789abcdef"
_MIXED = string.ascii_letters + string.digits

# Key formats of common services, as (prefix, length after the prefix, alphabet).
_KEY_FORMATS = (
    ("AKIA", 16, string.ascii_uppercase + "234567"),
    ("AIza", 35, _MIXED + "_-"),
    ("ghp_", 36, _MIXED),
    ("glpat-", 20, _MIXED),
    ("xoxb-", 48, _MIXED + string.digits * 5 + "--"),
    ("sk_live_", 24, _MIXED),
    ("sk-", 48, _MIXED),
    ("eyJ", 140, _MIXED + "_-."),
    ("-----BEGIN ", 900, _MIXED + "+/"),
)
_SECRET_NAMES = "token secret password passwd api_key apiKey access_key client_secret auth Bearer".split()
_DIGEST_NAMES = "sha1 sha256 md5 hash digest checksum integrity commit revision etag uuid request_id".split()
_OTHER_NAMES = "name class href src type version locale mode title handler".split()
_ASSIGNMENTS = (' = "', '="', "=", ": ", '": "', " = '", " ")
_PATHS = (
    "",
    "",
    "",
    "web",
    "src/app.py",
    "lib/client.js",
    "README.md",
    ".env",
    "config/prod.yaml",
    "settings.py",
)
_HARMLESS_PATHS = (
    "tests/test_login.py",
    "examples/demo.js",
    "fixtures/users.json",
    "package-lock.json",
    "go.sum",
)


def _random_string(rng: Random, alphabet: str, *lengths: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.choice(lengths)))


def _generate_finding(rng: Random) -> tuple[str, str, str, str, bool]:
    prefix, length, alphabet = rng.choice(_KEY_FORMATS)
    random_value = rng.choice(
        [
            _random_string(rng, _HEX, 16, 32, 40, 40, 64),
            _random_string(rng, _HEX, 20, 32, 40, 48),
            _random_string(rng, _MIXED, 16, 24, 32, 40),
            _random_string(rng, _MIXED + "+/", 27, 43, 86) + "=",
            str(uuid.UUID(int=rng.getrandbits(128))),
        ]
    )
    parts = [
        rng.choice(DICTIONARY) if rng.random() < 0.8 else word(rng)
        for _ in range(rng.randint(2, 6))
    ]
    identifier = rng.choice(
        [
            "_".join(parts),
            "-".join(parts),
            "/".join(parts),
            "".join(map(str.title, parts)),
        ]
    )
    placeholder = rng.choice(
        [
            f"your_{parts[0]}_key_here",
            f"${{{parts[0]}_{parts[1]}}}",
            f"<{identifier}>",
            f"{parts[0]}password",
        ]
        + [
            rng.choice([prefix, ""]) + rng.choice("xX0*") * rng.randint(8, 40),
            "_".join(parts),
        ]
    )
    # Each option is (value, possible variable names, possible file paths, is_secret).
    value, names, paths, is_secret = rng.choice(
        [
            *[(random_value, _SECRET_NAMES, _PATHS, True)] * 3,
            *[
                (
                    prefix + _random_string(rng, alphabet, length),
                    _SECRET_NAMES + [""] * 12,
                    _PATHS + _HARMLESS_PATHS,
                    True,
                )
            ]
            * 2,
            (
                _random_string(rng, _MIXED + string.digits + "!@#", 10, 12, 16, 20),
                _SECRET_NAMES,
                _PATHS,
                True,
            ),
            (_random_string(rng, _MIXED, 32, 40), [""], _PATHS, True),
            *[(random_value, _DIGEST_NAMES, _PATHS + _HARMLESS_PATHS, False)] * 2,
            (random_value, _SECRET_NAMES + [""], _HARMLESS_PATHS, False),
            (
                _random_string(rng, rng.choice([_HEX, string.digits]), 20, 32, 40, 64),
                _OTHER_NAMES + [""] * 9,
                _PATHS,
                False,
            ),
            *[(placeholder, _SECRET_NAMES, _PATHS + _HARMLESS_PATHS, False)] * 2,
            (
                identifier + rng.choice(["", "2", "/2019/07"]),
                _OTHER_NAMES + [""] * 9,
                _PATHS,
                False,
            ),
            *[
                (
                    word(rng, rng.randint(5, 12)),
                    _OTHER_NAMES + _SECRET_NAMES[:2] + [""] * 40,
                    _PATHS,
                    False,
                )
            ]
            * 2,
        ]
    )
    name = rng.choice(names)
    assignment = rng.choice(_ASSIGNMENTS) if name else ""
    before = f"{generate_sentence(rng, 1, 5)} {name}{assignment}"
    after = f"{assignment[-1:].strip('=')} {generate_sentence(rng, 1, 5)}"
    if not is_secret and rng.random() < 0.1:
        after = f" # {rng.choice(['example', 'dummy', 'fake'])}{after}"
    if rng.random() < 0.15 and not value.startswith(prefix):
        value, before = value.upper(), before.upper()
    return value, before, after, rng.choice(paths), is_secret


def labelled_findings(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate secrets (keys, passwords) and non-secrets (checksums, ids, long words, placeholders, test values)."""
    rng = Random(seed)
    schema = (
        "candidate STRING, before STRING, after STRING, path STRING, is_secret BOOLEAN"
    )
    return literal_rows(spark, schema, (_generate_finding(rng) for _ in range(count)))
