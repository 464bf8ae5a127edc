"""Credential detection and redaction using only DataFrame functions.

A high-recall regex extracts candidates. Most are long words, identifiers, checksums or placeholders, so a random
forest is trained on labelled findings to distinguish those from real secrets. Its trees are compiled into SQL.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.frames import extend, let, unused_column_name, text_of
from tallyworks.llm.trees import Tree, tree_to_sql, extract_trees

# Matches the start of a URL, a key block, or a key preceded by a name or bracket.
# Capturing any of these as a single value would hide the key inside it.
_ENCLOSING = r"//|-----BEGIN |(?:[\w+.-]*+:|[\[{`*]++)(?://|[A-Za-z0-9_+/-]{20})"

# Matches a private key block, a quoted or unquoted assigned value, or any long run of key characters.
# A lookbehind must have bounded length, so a match may include leading whitespace that is not part of the candidate.
CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----",
        r"""(?<=["'])(?<=[=:] ?["'])[^\s"']{8,}+(?=["'])""",
        r"""(?<==)[^\s"'&;,<>()=]{8,}+={0,2}""",
        rf"""(?<=[=:])[ \t]*+(?!{_ENCLOSING})[^\s"'&;,<>()=]{{8,}}+={{0,2}}""",
        r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+(?:\.[A-Za-z0-9_-]{10,}+){0,2}+={0,2}",
    ]
)

# Number of context characters on each side of a candidate.
CONTEXT_CHARS = 40

# Candidates are at least eight characters long, so this many neighbours always fill the context on one side.
_CONTEXT_NEIGHBOURS = math.ceil(CONTEXT_CHARS / 8)

# Common words in identifiers, paths and placeholders, plus frequent English suffixes.
DICTIONARY = """
    abstract access account admin api app application auth base blob build cache change class client code com
    config connection content context controller create data default delete dev doc dummy element env error event
    example factory fake file form get handler here home html http image index info insert item java key lib list
    load local main manager max message model module name new node null object org page pass path placeholder
    private project provider public read replace request resource response sample secret server service session
    set source src static string system template test text time token type update user util value view word write
    your able and ent ing ion ment the with
""".split()

# Key prefixes of well-known services and formats.
_KEY_PREFIX = "^(?:AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abps]-|[rs]k_live_|sk-|eyJ|-----BEGIN)"
_SECRET_WORD = r"(?i)(?:token|secret|passw(?:or)?d|pwd|key|credentials?|bearer|auth)\W{0,6}(?:is\W{1,3})?\z"
_DIGEST_WORD = r"(?i)(?:sha\d*|md5|hash|digest|checksum|integrity|commit|revision|etag|uuid|\bid|_id)\W{0,6}\z"
_SAMPLE_WORD = r"(?i)\b(?:example|sample|dummy|fake|placeholder)\b(?![.@]\w)"
_SAMPLE_PATH = (
    r"(?i)(?:^|[/_.-])(?:tests?|specs?|examples?|samples?|fixtures?|mocks?)(?:$|[/_.-])"
)
_GENERATED_PATH = r"(?i)lock\b|\.sum$|\.min\.js$|\.svg$"
_SETTINGS_PATH = (
    r"(?i)\.(?:env|ini|cfg|conf|ya?ml|toml|properties|pem)$|config|settings|credentials"
)


def features(candidate: Column, before: Column, after: Column, path: Column) -> Column:
    """Build a candidate's feature vector as an array of doubles."""
    length = F.greatest(F.length(candidate), F.lit(1))
    before = F.right(before, F.lit(CONTEXT_CHARS))
    after = F.left(after, F.lit(CONTEXT_CHARS))
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / length

    feature_columns = {
        "length": length,
        "class_transitions": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "digit_transitions": match_rate("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        "vowel_transitions": match_rate("(?i)[aeiou](?=[a-z&&[^aeiou]])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": match_rate("[0-9]"),
        "separators": match_rate("[_/.-]"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(F.lower(candidate), dictionary_pattern, ""))
        / length,
        "key_prefix": candidate.rlike(_KEY_PREFIX),
        "template": candidate.rlike(r"^[$<{%]"),
        "sample_path": path.rlike(_SAMPLE_PATH),
        "generated_path": path.rlike(_GENERATED_PATH),
        "settings_path": path.rlike(_SETTINGS_PATH),
        "secret_word": before.rlike(_SECRET_WORD),
        "digest_word": before.rlike(_DIGEST_WORD),
        "sample_word": F.concat_ws(" ", before, after).rlike(_SAMPLE_WORD),
    }
    return F.array(*[value.cast("double") for value in feature_columns.values()])


def _running_totals(numbers: Column) -> Column:
    """Compute an array's inclusive prefix sums in O(log n) passes."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.length(F.bin(F.size(numbers))) - 1), numbers, scan_step
    )


def _split_candidates_and_gaps(text: Column) -> Column:
    """Split a text into two arrays: its candidates, and the gaps before, between and after them."""

    def split_on_matches(matches: Column) -> Column:
        paddings = F.transform(
            matches, lambda match: F.regexp_extract(match, r"^[ \t]*", 0)
        )
        gaps = F.zip_with(
            F.split(text, CANDIDATE_PATTERN),
            paddings,
            lambda gap, pad: F.concat_ws("", gap, pad),
        )
        return F.array(
            F.transform(matches, lambda match: F.ltrim(match, F.lit(" \t"))), gaps
        )

    return let(
        F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0), split_on_matches
    )


def _candidate_context(candidates: Column, gaps: Column, i: Column) -> Column:
    """Return the text before and after candidate ``i``, including other candidates, since its name may be one."""
    steps = range(1, _CONTEXT_NEIGHBOURS + 1)
    context_chars = F.lit(CONTEXT_CHARS)
    before = [
        part
        for step in reversed(steps)
        for part in (F.get(candidates, i - step), F.get(gaps, i - step + 1))
    ]
    after = [
        part
        for step in steps
        for part in (F.get(gaps, i + step), F.get(candidates, i + step))
    ]
    return F.array(
        F.substr(F.concat_ws("", *before), -context_chars),
        F.left(F.concat_ws("", *after), context_chars),
    )


@dataclass(frozen=True)
class SecretScanner:
    """A random forest classifier in which each tree votes 1 for a secret and 0 otherwise."""

    trees: list[Tree]

    @classmethod
    def train(
        cls, findings: DataFrame, n_trees: int = 31, max_depth: int = 8
    ) -> "SecretScanner":
        """Train on all findings, given as ``candidate``, ``before`` and ``after`` context, ``path`` and ``is_secret``.

        Rows with a null candidate or label are dropped. Other nulls are treated as empty strings.
        """
        columns = map(text_of, ("candidate", "before", "after", "path"))
        examples = findings.dropna(subset=["candidate", "is_secret"]).select(
            array_to_vector(features(*columns)).alias("features"),
            F.col("is_secret").cast("double").alias("label"),
        )
        if examples.select("label").distinct().count() < 2:
            raise ValueError(
                "the findings must include both secrets and false positives"
            )
        forest = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
        )
        return cls(extract_trees(forest.fit(examples)))

    def scan(
        self,
        docs: DataFrame,
        text: str = "text",
        path: str | None = None,
        threshold: float = 0.5,
        mask: str = "[SECRET]",
    ) -> DataFrame:
        """Scan each full text, adding its ``findings`` and a ``redacted_text`` with each secret replaced by ``mask``.

        Each finding has the candidate's zero-based ``start`` and its ``length`` in characters, ``votes`` (the
        fraction of trees that classify it as a secret), and ``is_secret`` (``votes >= threshold``). Rows are scanned
        independently, without a shuffle. Null text has no findings and stays null. A null path is treated as empty.
        """
        temp_column = unused_column_name(docs, "scanned")
        file_path = text_of(path) if path else F.lit("")

        def featurize(candidates: Column, gaps: Column) -> Column:
            contexts = F.transform(
                candidates, lambda _, i: _candidate_context(candidates, gaps, i)
            )
            vectors = F.zip_with(
                candidates,
                contexts,
                lambda value, ctx: features(value, ctx[0], ctx[1], file_path),
            )
            return F.struct(
                candidates.alias("values"),
                gaps.alias("gaps"),
                vectors.alias("features"),
            )

        parts = _split_candidates_and_gaps(text_of(text))
        scanned = docs.withColumn(
            temp_column,
            F.explode(F.array(let(parts, lambda pair: featurize(pair[0], pair[1])))),
        )
        candidates = F.col(temp_column)["values"]
        gaps = F.col(temp_column)["gaps"]
        vote_sum_sql = " + ".join(tree_to_sql(tree, "features") for tree in self.trees)
        votes = F.expr(
            f"transform({temp_column}.features, features -> ({vote_sum_sql}) / {len(self.trees)})"
        )
        end_offsets = _running_totals(
            F.transform(
                candidates, lambda value, i: F.length(gaps[i]) + F.length(value)
            )
        )

        def build_finding(scored: Column, i: Column) -> Column:
            return F.struct(
                (scored["end"] - F.length(candidates[i])).alias("start"),
                F.length(candidates[i]).alias("length"),
                scored["votes"].alias("votes"),
                (scored["votes"] >= threshold).alias("is_secret"),
            )

        def build_output(findings: Column) -> Column:
            masked = F.transform(
                findings,
                lambda x, i: F.when(x["is_secret"], mask).otherwise(candidates[i]),
            )
            redacted = F.concat_ws(
                "",
                F.zip_with(
                    gaps, masked, lambda gap, value: F.concat_ws("", gap, value)
                ),
            )
            return F.struct(
                findings.alias("findings"),
                F.when(F.isnotnull(text), redacted).alias("redacted_text"),
            )

        findings = F.transform(
            F.arrays_zip(end_offsets.alias("end"), votes.alias("votes")), build_finding
        )
        return extend(scanned, let(findings, build_output)).drop(temp_column)
