"""Synthetic training data for the secret scanner, for use until a team has labelled its own findings.

Every value is generated from a hash of the row id; none is a real credential.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.secrets import DICTIONARY

_ASSIGNMENT_PREFIXES = [
    'token = "',
    "password=",
    "api_key: ",
    '"secret": "',
    "AUTH_TOKEN=",
    "Bearer ",
    "db://app:",
    "passwd: ",
]
_QUOTED_PASSWORD_PREFIXES = [
    'password = "',
    'passphrase: "',
    '"secret": "',
    'DB_PASS="',
    'pwd="',
]
_QUOTED_NAME_PREFIXES = ['key = "', '"key": "', 'sort_key: "', 'token: "']
_URL_PREFIXES = [
    "see https://docs.site.org/file/d/",
    "http://cdn.shop.net/img/",
    "(www.tube.tv:8080/v/",
    "https://a.io/",
]
_WEBHOOK_PREFIXES = [
    "https://hooks.chat.io/services/T01/B02/",
    "url: https://chat.net/api/webhooks/123/",
]
_PROSE_PREFIXES = [
    "",
    "and then the ",
    "as was said. ",
    "see\n",
    "value: ",
    "the key point is that ",
    "passed on ",
    "x = ",
]
_BENIGN_PREFIXES = [
    "commit ",
    "sha256: ",
    "checksum=",
    'request_id = "',
    "etag: ",
    "public_key: ",
    "md5 ",
    "uuid ",
]
_SUFFIXES = ["", '"', " and so on", "\n", '", next', ". Then"]
_EXAMPLE_SUFFIXES = [
    '" # example',
    " (dummy value)",
    " replace with your own",
    " is a placeholder",
]
_PRODUCTION_PATHS = [
    "",
    "web",
    "src/app.py",
    "news/today",
    ".env",
    "deploy/prod.yaml",
    "config/settings.py",
]
_TEST_PATHS = [
    "tests/test_login.py",
    "docs/setup.md",
    "examples/client.js",
    "spec/fixtures.rb",
]
_ISSUER_PREFIXES = [
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "sk_live_",
    "sk-",
    "hf_",
    "npm_",
    "AIza",
]
_COMMON_WORDS = (
    "apple blue bridge candle dance eleven forest garden happy island jump kitchen lemon monkey north ocean "
    "pencil quiet river stone tiger umbrella violet winter yellow zebra"
).split()
_SYLLABLES = (
    "an be ble ch ci de eau en er ge ha heit ing keit le lich ment nd on ou que re sch sh st th tion tre ung ver wh zu"
).split()


class _RandomSqlBuilder:
    """Build SQL expressions for random values. Each call hashes the row ``id`` with a new salt, so draws are independent."""

    def __init__(self, seed: int):
        self.seed, self.salts = seed, count()

    def number(self, low: int, high: int) -> str:
        return f"int(pmod(xxhash64({self.seed}, {next(self.salts)}, id), {high - low + 1}) + {low})"

    def one_of(self, choices: Sequence[str]) -> str:
        return f"element_at(split('{'|'.join(choices)}', '[|]'), {self.number(1, len(choices))})"

    def either(self, *exprs: str) -> str:
        return f"elt({self.number(1, len(exprs))}, {', '.join(exprs)})"

    def hexadecimal(self, min_length: int, max_length: int) -> str:
        return f"left({self._digest()}, {self.number(min_length, max_length)})"

    def characters(self, char_class: str, min_length: int, max_length: int) -> str:
        pool = f"base64(unhex({self._digest()} || {self._digest()}))"
        return f"left(regexp_replace({pool}, '[^{char_class}]', ''), {self.number(min_length, max_length)})"

    def digits(self, min_length: int, max_length: int) -> str:
        return f"left(translate({self._digest()}, 'abcdef', ''), {self.number(min_length, max_length)})"

    def mixed(self, min_length: int, max_length: int) -> str:
        return self.characters("A-Za-z0-9", min_length, max_length)

    def words(
        self, separator: str, num_words: int, choices: Sequence[str] = DICTIONARY
    ) -> str:
        return f"concat_ws('{separator}', {', '.join(f'initcap({self.one_of(choices)})' for _ in range(num_words))})"

    def _digest(self) -> str:
        return f"sha2(concat_ws(':', {self.seed}, {next(self.salts)}, id), 512)"


def generate_starter_findings(
    spark: SparkSession, rows_per_kind: int = 300, seed: int = 0
) -> DataFrame:
    """Generate common credentials and false positives as ``before``, ``candidate``, ``after``, ``path`` and ``is_secret``."""
    rand = _RandomSqlBuilder(seed)
    aws_key = f"{rand.one_of(['AKIA', 'ASIA'])} || {rand.characters('A-Z0-9', 16, 16)}"
    alphabetic_aws_key = f"'AKIA' || {rand.characters('A-Z', 16, 16)}"
    jwt = f"'eyJ' || {rand.mixed(20, 40)} || '.eyJ' || {rand.mixed(30, 70)} || '.' || {rand.mixed(43, 43)}"
    private_key = f"'-----BEGIN ' || 'PRIVATE KEY----- ' || {rand.mixed(64, 64)} || ' ' || {rand.mixed(40, 64)}"
    uuid = f"regexp_replace({rand.hexadecimal(32, 32)}, '(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '$1-$2-$3-$4-')"
    weak_password = f"{rand.one_of(DICTIONARY)} || {rand.one_of(['', '!', '_'])} || {rand.digits(3, 4)}"
    template = rand.either(
        f"'$' || upper({rand.words('_', 2)})",
        f"'<' || {rand.words('-', 2)} || '>'",
        "'getenv()'",
    )
    identifier = rand.either(
        rand.words("", 4),
        f"upper({rand.words('_', 3)})",
        f"{rand.words('/', 3)} || {rand.digits(1, 4)}",
    )
    symbols = ["!", "#", ",", ";", "&", "@", "*", ".", "%"]
    strong_password = "||".join(
        [
            rand.mixed(3, 9),
            rand.one_of(symbols),
            rand.mixed(1, 6),
            rand.one_of(["", *symbols]),
        ]
    )
    strong_password += f"|| {rand.mixed(3, 9)}"
    phrase = f"lower(substring_index({rand.words(' ', 6, _COMMON_WORDS)}, ' ', {rand.number(3, 6)}))"
    sentence = f"{rand.one_of(['Enter your ', 'must be a ', 'Invalid ', 'the ', 'is not the '])} || {phrase}"
    general_prefixes = _ASSIGNMENT_PREFIXES + _PROSE_PREFIXES
    all_paths = _PRODUCTION_PATHS + _TEST_PATHS
    # Each entry is (label, value expression, prefixes, suffixes, paths).
    finding_specs = [
        (
            True,
            rand.either(aws_key, alphabetic_aws_key),
            general_prefixes,
            _SUFFIXES,
            all_paths,
        ),
        (
            True,
            f"{rand.one_of(_ISSUER_PREFIXES)} || {rand.mixed(24, 48)}",
            general_prefixes,
            _SUFFIXES,
            all_paths,
        ),
        (True, rand.either(jwt, private_key), general_prefixes, _SUFFIXES, all_paths),
        (True, rand.hexadecimal(12, 64), _ASSIGNMENT_PREFIXES, _SUFFIXES, all_paths),
        (
            True,
            rand.either(rand.hexadecimal(8, 24), uuid, rand.digits(8, 20)),
            _ASSIGNMENT_PREFIXES,
            _SUFFIXES,
            all_paths,
        ),
        (True, rand.mixed(8, 48), _ASSIGNMENT_PREFIXES, _SUFFIXES, all_paths),
        (True, rand.mixed(28, 64), _PROSE_PREFIXES, _SUFFIXES, all_paths),
        (True, weak_password, _ASSIGNMENT_PREFIXES, _SUFFIXES, _PRODUCTION_PATHS),
        (
            True,
            strong_password,
            _ASSIGNMENT_PREFIXES + _QUOTED_PASSWORD_PREFIXES,
            _SUFFIXES,
            all_paths,
        ),
        (True, phrase, _QUOTED_PASSWORD_PREFIXES, _SUFFIXES, all_paths),
        (True, rand.mixed(20, 64), _WEBHOOK_PREFIXES, _SUFFIXES, all_paths),
        (
            False,
            rand.characters("A-Za-z0-9", 16, 48),
            _URL_PREFIXES,
            _SUFFIXES + ["/edit"],
            all_paths,
        ),
        (
            False,
            sentence,
            _QUOTED_PASSWORD_PREFIXES + _QUOTED_NAME_PREFIXES,
            _SUFFIXES,
            all_paths,
        ),
        (False, phrase, _QUOTED_NAME_PREFIXES, _SUFFIXES, all_paths),
        (False, weak_password, _ASSIGNMENT_PREFIXES, _SUFFIXES, _TEST_PATHS),
        (
            False,
            rand.either(weak_password, rand.mixed(8, 20)),
            _ASSIGNMENT_PREFIXES,
            _EXAMPLE_SUFFIXES,
            all_paths,
        ),
        (
            False,
            rand.either(template, f"lower({rand.words('_', 2)})"),
            _ASSIGNMENT_PREFIXES,
            _SUFFIXES,
            all_paths,
        ),
        (
            False,
            f"repeat({rand.one_of('xX*0')}, {rand.number(6, 40)})",
            general_prefixes,
            _SUFFIXES,
            all_paths,
        ),
        (
            False,
            rand.either(rand.hexadecimal(16, 64), uuid),
            _BENIGN_PREFIXES + _PROSE_PREFIXES,
            _SUFFIXES,
            all_paths,
        ),
        (False, rand.mixed(16, 64), _BENIGN_PREFIXES, _SUFFIXES, all_paths),
        (
            False,
            rand.digits(16, 24),
            _BENIGN_PREFIXES + _PROSE_PREFIXES,
            _SUFFIXES,
            all_paths,
        ),
        (
            False,
            f"upper({rand.words('', 7, _SYLLABLES)})",
            _PROSE_PREFIXES,
            _SUFFIXES,
            all_paths,
        ),
        (False, identifier, general_prefixes, _SUFFIXES, all_paths),
    ]
    row_exprs = (
        f"array({rand.one_of(prefixes)}, {value}, {rand.one_of(suffixes)}, {rand.one_of(paths)}, '{label}')"
        for label, value, prefixes, suffixes, paths in finding_specs
    )
    # Spark interprets lambda expressions. For so few rows, that is much faster than running codegen for every spec.
    explode_expr = f"explode(transform(array(id), id -> array({', '.join(row_exprs)}))[0]) AS parts"
    exploded_df = spark.range(0, rows_per_kind, numPartitions=1).selectExpr(
        explode_expr
    )
    findings_df = exploded_df.selectExpr(
        *(f"parts[{index}]" for index in range(4)), "boolean(parts[4])"
    )
    return findings_df.toDF("before", "candidate", "after", "path", "is_secret")
