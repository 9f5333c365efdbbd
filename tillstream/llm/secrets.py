"""Detect credentials in text, using a random forest to filter out false positives.

A high-recall regex extracts candidates. The forest classifies each one by its length, character
class transitions, dictionary word coverage, document path and surrounding context. The forest is
compiled into a SQL expression, so a scan is a single pass in the JVM with no shuffle and no
Python UDFs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    greatest,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillstream.sources.scratch import materialize

MASK = "[SECRET]"

# Words that are common in identifiers and placeholders but rare in random keys.
DICTIONARY = (
    "access account admin api application auth backup base build cache change class client config connection "
    "content controller data default demo dummy enter environment example factory fake false field file format "
    "handler here hidden index insert inter item key list local login manager message model name none null number "
    "object optional pass placeholder private public redacted replace request required response sample secret server "
    "service session setting string test the token true type unknown update user value version word your"
).split()

# The most frequent character bigrams in Western European languages.
_COMMON_BIGRAMS = (
    "al an ar as at be ch co de ea ed ei en er es ge ha he ie in io is it "
    "la le me nd ne ng nt on or os ou re se st te th ti to ue un"
)

_PASSWORD_KEYWORD_PATTERN = "secret|password|passwd|passphrase|pwd|pass"
_SECRET_KEYWORD_PATTERN = (
    f"key|token|{_PASSWORD_KEYWORD_PATTERN}|auth|bearer|credentials?"
)
_BENIGN_KEYWORD_PATTERN = r"sha\d*|md5|hash|digest|checksum|commit|revision|etag|integrity|uuid|\bid|_id|public|fingerprint"
_EXAMPLE_KEYWORD_PATTERN = "example|sample|dummy|placeholder|fake|replace"
# Words that indicate a quoted value is a sentence or a label rather than a passphrase.
_PROSE_WORD_PATTERN = "a|an|and|are|at|be|enter|for|here|in|invalid|is|must|not|of|or|password|please|required|the|to|your?"
# Known issuer-specific credential prefixes.
_ISSUER_PREFIX_PATTERN = "A[KS]IA[A-Z0-9]{16}$|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|hf_|npm_|eyJ|-----BEGIN"

# Matched prefix that is not part of the value: an assignment operator or the username in a URL.
_VALUE_PREFIX_PATTERN = r"""://[^\s:/@]{1,64}+:|[=:][ \t]{0,3}+["']?+"""
# The label and headers of a PEM or OpenPGP private key. Newlines may be escaped, as they are in JSON.
_PRIVATE_KEY_LABEL_PATTERN = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_PRIVATE_KEY_HEADER_PATTERN = r"(?:\s|\\[rn]){1,8}+(?:Proc-Type|DEK-Info|Version|Comment|Charset): [^\n\\]{0,200}+"
# An assigned value ends at its closing quote or, without one, at whitespace or the next setting on the line.
_VALUE_PATTERN = "|".join(
    [
        r'"(?!-----BEGIN )(?:[^"\\\n]|\\.){6,}+(?=")',
        r"'(?!-----BEGIN )(?:[^'\\\n]|\\.){6,}+(?=')",
        r"""["']?+(?!-----BEGIN )(?:[^\s"',;&]|[,;&](?![\s"']|\z|[A-Za-z_][\w ]{1,32}+[=:])){6,}+""",
    ]
)
# Base64 can contain slashes, but after a host or port they delimit URL path segments, which are matched individually.
_BLOB_PATTERN = r"(?<!\w\.)(?!/|\d{2,5}/)(?=[\w+/-]+?[0-9A-Z])[\w+/-]++={0,2}"
_SEGMENT_PATTERN = r"(?=[\w+-]{16})(?=[\w+-]+?[0-9A-Z])[\w+-]++={0,2}"
_CANDIDATE_PATTERN = "|".join(
    [
        rf"""[=:](?<=(?i:{_SECRET_KEYWORD_PATTERN})["']?[ \t]{{0,3}}[=:])[ \t]{{0,3}}+(?:{_VALUE_PATTERN})""",
        r"://[^\s:/@]{1,64}+:[^\s/@]{3,}+(?=@)",
        rf"-----BEGIN {_PRIVATE_KEY_LABEL_PATTERN}(?:{_PRIVATE_KEY_HEADER_PATTERN}){{0,8}}+[\w+/=\s\\]{{16,}}+(?:-----END {_PRIVATE_KEY_LABEL_PATTERN})?",
        rf"(?<![\w+-])(?=[\w+/-]{{16}})(?:eyJ[\w-]++\.[\w-]++\.[\w-]++|(?<!/){_BLOB_PATTERN}|{_SEGMENT_PATTERN})",
    ]
)
_CONTEXT_CHARS = 64
_FINDING_FIELDS = ("before", "candidate", "after", "path")


def _extract_features(finding: Column) -> dict[str, Column]:
    """Return the numeric features for a struct of ``before``, ``candidate``, ``after`` and ``path``."""
    value = finding["candidate"]
    lower = F.lower(value)
    length = greatest(F.length(value), lit(1))
    before = F.lower(F.right(finding["before"], lit(_CONTEXT_CHARS)))
    after = F.lower(F.left(finding["after"], lit(_CONTEXT_CHARS)))
    path = F.lower(finding["path"])

    def match_ratio(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern)) / length

    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    features = {
        "length": length,
        "digits": match_ratio(value, "[0-9]"),
        "capitals": match_ratio(value, "[A-Z]"),
        "hexadecimal": value.rlike("^[0-9a-fA-F-]++$"),
        "issuer": value.rlike(f"^(?:{_ISSUER_PREFIX_PATTERN})"),
        "template": value.rlike(r"^[<{$%\[]|^\S*[()]"),
        "kind_changes": match_ratio(value, "[a-z]++|[A-Z]++|[0-9]++|[^A-Za-z0-9]++"),
        "common_pairs": match_ratio(lower, f"(?={_COMMON_BIGRAMS.replace(' ', '|')})"),
        "vowel_changes": match_ratio(lower, "[aeiouy](?=[b-df-hj-np-tv-xz])"),
        "repeats": match_ratio(lower, r"(.)(?=\1)"),
        "dictionary": 1
        - F.length(regexp_replace(lower, dictionary_pattern, "")) / length,
        "test_path": path.rlike(
            r"test|spec|fixture|mock|example|sample|\bdocs?\b|readme"
        ),
        "config_path": path.rlike("env|conf|settings|deploy|secret|credential"),
        "assigned": before.rlike(
            rf"""(?:{_SECRET_KEYWORD_PATTERN})["']?\s*(?:[=:]|\bis\b)?\s*["']?$|://[^\s:/@]+:$"""
        ),
        "secret_word": before.rlike(_SECRET_KEYWORD_PATTERN),
        "password_word": before.rlike(rf"(?:{_PASSWORD_KEYWORD_PATTERN})\W*$"),
        "spaces": regexp_count(value, lit(" ")),
        "symbols": match_ratio(value, r"[^\w\s]"),
        "sentence": lower.contains(" ")
        & lower.rlike(rf"\b(?:{_PROSE_WORD_PATTERN})\b"),
        "in_link": before.rlike(r"\w\.\w++(?::\d++)?/(?:\S*/)?$|//$"),
        "hook_link": before.rlike(r"hooks?\b\S*/$"),
        "harmless_word": before.rlike(
            rf"(?:{_BENIGN_KEYWORD_PATTERN})(?:[ _]?key)?\W*$"
        ),
        "example_word": concat_ws(" ", before, after).rlike(
            rf"(?<![.@])\b(?:{_EXAMPLE_KEYWORD_PATTERN})\b(?!\.\w)"
        ),
    }
    return {
        name: coalesce(feature.cast("double"), lit(0.0))
        for name, feature in features.items()
    }


@dataclass(frozen=True)
class SecretScanner:
    """A trained random forest. Each node is a leaf prediction (0 or 1) or ``(feature, threshold, left, right)``.

    The left subtree applies to feature values up to and including the split threshold.
    """

    trees: tuple
    threshold: float = 0.5

    @classmethod
    def of(cls, forest: RandomForestClassificationModel) -> SecretScanner:
        nodes = re.finditer(
            r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", forest.toDebugString
        )
        feature_names = list(_extract_features(col("finding")))
        return cls(
            tuple(_parse_tree(nodes, feature_names) for _ in range(forest.getNumTrees))
        )

    def scores(self, features: Column) -> Column:
        """Return the fraction of trees that predict a secret, for each struct in a feature array."""

        def tree_to_sql(tree: tuple | float) -> str:
            if not isinstance(tree, tuple):
                return f"{tree}D"
            name, threshold, left, right = tree
            return f"IF(one.{name} <= {threshold!r}D, {tree_to_sql(left)}, {tree_to_sql(right)})"

        votes_sql = f"aggregate(array({', '.join(map(tree_to_sql, self.trees))}), 0D, (votes, vote) -> votes + vote)"
        return call_function(
            "transform", features, expr(f"one -> {votes_sql} / {len(self.trees)}")
        )


def featurize_findings(findings: DataFrame) -> DataFrame:
    """Add each finding's features as a struct in ``measured`` and as a vector in ``features``."""
    features = _extract_features(col("finding"))
    features_df = findings.withColumn("finding", struct(*_FINDING_FIELDS)).withColumns(
        features
    )
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(features_df)
    return assembled_df.select(
        *findings.columns, struct(*features).alias("measured"), "features"
    )


def fit_forest(
    findings: DataFrame,
    *,
    trees: int = 21,
    depth: int = 11,
    max_findings: int = 200_000,
    seed: int = 0,
) -> RandomForestClassificationModel | None:
    """Train a forest on findings with ``before``, ``candidate``, ``after``, ``path`` and the label ``is_secret``.

    At most ``max_findings`` rows are sampled by hash. Rows with a null candidate or label are
    dropped. Returns ``None`` unless both classes are present.
    """
    labelled_df = findings.select(
        *_FINDING_FIELDS, col("is_secret").cast("double").alias("label")
    )
    valid_df = labelled_df.dropna(subset=["candidate", "label"])
    sample_df = materialize(
        valid_df.orderBy(xxhash64(lit(seed), *_FINDING_FIELDS), "label").limit(
            max_findings
        )
    )
    train_df = featurize_findings(sample_df).select("label", "features").persist()
    try:
        if train_df.agg(F.min("label") < F.max("label")).first()[0] is not True:
            return None
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=seed
        )
        return classifier.fit(train_df)
    finally:
        train_df.unpersist()


def fit_secret_scanner(findings: DataFrame, **options) -> SecretScanner:
    """Build a scanner from :func:`fit_forest`. If no model can be trained, the scanner flags every candidate."""
    forest = fit_forest(findings, **options)
    return SecretScanner.of(forest) if forest else SecretScanner((1.0,))


def _parse_tree(nodes: Iterator[re.Match], feature_names: list[str]) -> tuple | float:
    """Parse the next tree from nodes listed in pre-order."""
    feature, threshold, prediction = next(nodes).groups()
    return (
        float(prediction)
        if prediction
        else (
            feature_names[int(feature)],
            float(threshold),
            _parse_tree(nodes, feature_names),
            _parse_tree(nodes, feature_names),
        )
    )


def scan_text(scanner: SecretScanner, text: Column | str, path: Column | str) -> Column:
    """Return a struct of the scored ``candidates`` and ``rest``, the text after the last candidate.

    Each candidate has ``before`` (the text since the previous candidate), the ``candidate`` value
    and its ``score``. Null text yields no candidates and a null ``rest``; a null path sets no path features.
    """
    text, path = (
        col(value) if isinstance(value, str) else value for value in (text, path)
    )

    def build_finding(part: Column) -> Column:
        prefix = regexp_extract(part["match"], f"^(?:{_VALUE_PREFIX_PATTERN})?", 0)
        return struct(
            concat(part["gap"], prefix).alias("before"),
            substr(part["match"], F.length(prefix) + 1).alias("candidate"),
            part["next"].alias("after"),
            path.cast("string").alias("path"),
        )

    def featurize(finding: Column) -> Column:
        return struct(
            *(
                feature.alias(name)
                for name, feature in _extract_features(finding).items()
            )
        )

    def score_findings(findings: Column) -> Column:
        scores = scanner.scores(transform(findings, featurize))
        return zip_with(
            findings, scores, lambda finding, score: finding.withField("score", score)
        )

    def build_result(matches: Column, gaps: Column) -> Column:
        num_matches = size(matches)
        parts = arrays_zip(
            F.slice(gaps, 1, num_matches), matches, F.slice(gaps, 2, num_matches)
        )
        named_parts = parts.cast(
            "array<struct<gap: string, match: string, next: string>>"
        )
        candidates = _let(transform(named_parts, build_finding), score_findings)
        return struct(
            candidates.alias("candidates"), element_at(gaps, -1).alias("rest")
        )

    def split_and_score(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, _CANDIDATE_PATTERN)).otherwise(
            array(text)
        )
        return _let(gaps, lambda bound_gaps: build_result(matches, bound_gaps))

    matches = regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0)
    return _let(coalesce(matches, array().cast("array<string>")), split_and_score)


def _let(value: Column, body) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def redact(scanner: SecretScanner, text: Column | str, path: Column | str) -> Column:
    """Replace each secret with :data:`MASK` and return a struct of ``text``, ``n_candidates`` and ``n_secrets``.

    Text without secrets, including null and empty text, is unchanged. Long text is scanned in full.
    """

    def is_secret(finding: Column) -> Column:
        return finding["score"] >= scanner.threshold

    def mask_secrets(scan_result: Column) -> Column:
        findings = scan_result["candidates"]
        parts = transform(
            findings,
            lambda finding: concat(
                finding["before"],
                when(is_secret(finding), MASK).otherwise(finding["candidate"]),
            ),
        )
        return struct(
            concat(array_join(parts, ""), scan_result["rest"]).alias("text"),
            size(findings).cast("long").alias("n_candidates"),
            size(F.filter(findings, is_secret)).cast("long").alias("n_secrets"),
        )

    return _let(scan_text(scanner, text, path), mask_secrets)


def find_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Return one row per candidate for triage: id, ``start`` and ``length`` in code points, ``score`` and ``is_secret``.

    Candidate values are omitted. Input rows with the same id, text and path are deduplicated,
    texts without candidates produce no rows, and other columns are ignored.
    """
    spans = transform(
        scan_text(scanner, text_col, path_col)["candidates"],
        lambda finding: struct(
            F.length(finding["before"]).alias("gap"),
            F.length(finding["candidate"]).alias("length"),
            finding["score"].alias("score"),
        ),
    )
    findings_df = docs.select(
        col(id_col).alias("id"),
        xxhash64(text_col, path_col).alias("version"),
        posexplode(spans),
    )
    findings_df = findings_df.select("id", "version", "pos", "col.*").distinct()
    end_offset = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("id", "version").orderBy("pos")
    )
    return findings_df.select(
        col("id").alias(id_col),
        (end_offset - col("length")).alias("start"),
        col("length").cast("long").alias("length"),
        "score",
        (col("score") >= scanner.threshold).alias("is_secret"),
    )
