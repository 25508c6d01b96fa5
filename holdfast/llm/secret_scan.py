"""Detect credentials using an Aho-Corasick keyword prefilter, anchored regexes and checksums."""

from __future__ import annotations

import base64
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame

from holdfast.llm.per_text import map_text

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, verified: boolean>>"
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# Bech32 alphabet and checksum generator constants, from BIP 173.
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Bare hex keys have no keyword, so the automaton also scans a copy of the text with hex digits
# mapped to H and everything else to X. Neither letter can occur in the lowercased text.
_HEX_CLASS_TABLE = bytes(
    ord("H" if chr(code) in "0123456789abcdef" else "X") for code in range(256)
)
_HEX_RUN = "X" + "H" * 24


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. `pattern` is only tried where one of the lowercase `keywords` starts.

    Matches that fail `plausible` or `checksum` are discarded, and the rule does not rescan the text
    they cover.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    plausible: Callable[[re.Match], bool] = bool
    checksum: Callable[[str], bool] | None = None


def crc32_base62_holds(token: str) -> bool:
    """Return whether a `prefix_body` token ends with its body's CRC-32 as six base-62 digits."""
    body = token.partition("_")[2]
    expected_crc = sum(
        _BASE62.index(digit) * 62**i for i, digit in enumerate(body[:-7:-1])
    )
    return expected_crc == zlib.crc32(body[:-6].encode())


def bech32_holds(token: str) -> bool:
    """Return whether a `prefix1data` token ends with a valid Bech32 checksum."""
    prefix, _, data = token.lower().rpartition("1")
    codes = prefix.encode()
    state = 1
    for value in (
        *(c >> 5 for c in codes),
        0,
        *(c & 31 for c in codes),
        *map(_BECH32.index, data),
    ):
        overflow = state >> 25
        state = (state & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            state ^= term * (overflow >> bit & 1)
    return state == 1


def _has_jwt_alg_header(match: re.Match) -> bool:
    header = match[1][: len(match[1]) // 4 * 4]
    return b'"alg"' in base64.urlsafe_b64decode(header)


BASE_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    Rule("access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    Rule("hex", (_HEX_RUN,), r"[0-9a-f]{24,}"),
)
# Token formats as documented by their issuers.
RULES = (
    *BASE_RULES,
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36,}",
        checksum=crc32_base62_holds,
    ),
    Rule("npm", ("npm_",), r"\bnpm_[A-Za-z0-9]{36,}", checksum=crc32_base62_holds),
    Rule(
        "age",
        ("age-secret-key-1",),
        rf"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}",
        checksum=bech32_holds,
    ),
    Rule("slack", ("xoxb-", "xoxp-"), r"\bxox[bp]-[0-9]{8,}-[A-Za-z0-9-]{20,}"),
    Rule("stripe", ("sk_live_", "rk_live_"), r"\b[sr]k_live_[A-Za-z0-9]{24,}"),
    Rule(
        "jwt",
        ("eyj",),
        r"(?<![\w-])(eyJ[\w-]++)\.[\w-]++\.[\w-]{16,}",
        _has_jwt_alg_header,
    ),
    Rule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----"
        r"(?:[^-]++|-(?!----))++-----END \1-----",
    ),
)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each text in full and add a `secrets` column of (kind, start, end, verified) spans.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then by rule, and are
    leftmost and non-overlapping within a kind. `verified` means an embedded checksum was valid.
    Null and empty texts have no spans. Rows are scanned independently, so there is no shuffle,
    duplicate rows get identical spans, and empty input gives empty output. An existing `secrets`
    column is overwritten; all other columns pass through unchanged, including nulls.
    """
    return docs.withColumn(
        "secrets", map_text("text", lambda: Scanner(rules).scan, _SPANS_SCHEMA)
    )


class Scanner:
    """Secret scanner backed by a single Aho-Corasick automaton over all rule keywords."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.automaton = ahocorasick.Automaton()
        for keyword in {keyword for rule in rules for keyword in rule.keywords}:
            rule_ids = [
                rule_id
                for rule_id, rule in enumerate(rules)
                if keyword in rule.keywords
            ]
            self.automaton.add_word(keyword, (len(keyword), rule_ids))
        self.automaton.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return the (kind, start, end, verified) spans of the secrets in `text`."""
        # Encode one byte per code point so that match offsets also apply to the original text.
        ascii_bytes = text.encode("ascii", "replace")
        starts = defaultdict(set)
        for view in (
            ascii_bytes.lower(),
            b"X" + ascii_bytes.translate(_HEX_CLASS_TABLE),
        ):
            for end_index, (length, rule_ids) in self.automaton.iter(view.decode()):
                for rule_id in rule_ids:
                    starts[rule_id].add(end_index + 1 - length)
        spans = (
            span for i in sorted(starts) for span in self._confirm(i, starts[i], text)
        )
        return sorted(spans, key=lambda span: span[1])

    def _confirm(self, rule_id: int, starts: set[int], text: str) -> Iterator[tuple]:
        rule, match_end = self.rules[rule_id], 0
        for start in sorted(starts):
            if start >= match_end and (
                match := self.patterns[rule_id].match(text, start)
            ):
                match_end = match.end()
                if rule.plausible(match) and (
                    rule.checksum is None or rule.checksum(match[0])
                ):
                    yield rule.kind, start, match_end, rule.checksum is not None
