"""Secrets in texts: known shapes, and strings that nothing around them predicts.

Passwords set in configuration, cloud access keys and long hexadecimal runs have
fixed shapes. Other secrets are found by novelty: a candidate near a sensitive word is
compressed by zstandard with the text around it and common identifiers as its
dictionary. Words and identifiers shrink more than random strings of the same alphabet; a
random key does not.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from reqlake.llm.tables import read

KINDS = ["assign", "access", "hex", "novel"]
NAMES = ["password", "passwd", "secret", "token", "apikey", "api_key"]
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

SENSITIVE_NAMES = ["secret", "passw", "token", "credential", "private", "auth", "bearer", "key"]
SENSITIVE = re.compile("|".join(SENSITIVE_NAMES), re.IGNORECASE | re.ASCII)
LEAST_LENGTH = 16
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}|[A-Za-z0-9+/_-]{15}=|[A-Za-z0-9+/_-]{14}==")
REACH = 48  # characters from a sensitive word to the start of its secret
CONTEXT = 1_024  # characters on either side that serve as dictionary
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
NAME_PART_LENGTH = 4.25  # of 98% of random keys of letters alone, the parts are shorter
NAME_PAIRS = 0.1  # 99% of them have less likely letter pairs
LEAST_NOVELTY = 0.85  # compressed size, as a share of a random string's
DIGITS, SMALL, LARGE = b"0123456789", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = [  # usual alphabets of keys, small ones first
    DIGITS + SMALL[:6],
    DIGITS + LARGE[:6],
    LARGE + b"234567",
    DIGITS + SMALL,
    DIGITS + LARGE,
    DIGITS + SMALL + LARGE,
    DIGITS + SMALL + LARGE + b"+/",
    DIGITS + SMALL + LARGE + b"_-",
    DIGITS + SMALL + LARGE + b"+/_-",
]
IDENTIFIERS = (
    "access account address application array authorization base64 begin boolean certificate class client config "
    "configuration connection content context credential database default development document environment example "
    "export false function header identifier import index integer interface length localhost message method module "
    "null number object options package parameter password private process production property public query request "
    "response result return secret server service session settings signature source static status string system "
    "table template timestamp token true undefined user username value variable version abcdefghijklmnopqrstuvwxyz "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789"
)
MARK = "[secret]"
SCHEMA = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

Span = tuple[int, int, int]  # start, place in KINDS, end


def known_spans(text: str) -> list[Span]:
    """Secrets of known shape. A kind's matches are leftmost and do not overlap."""
    small = text.lower()
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    if any(name in small for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def surroundings(text: str, start: int, end: int) -> str:
    """The text on either side, with other copies of the string itself blanked out."""
    value, reach = text[start:end], CONTEXT + end - start
    blank = " " * len(value)
    before = text[max(0, start - reach) : start].replace(value, blank)[-CONTEXT:]
    return f"{before} {text[end : end + reach].replace(value, blank)[:CONTEXT]}"


def random_like(value: str) -> bytes:
    """A random string, always the same, of the value's length and of the smallest usual alphabet that has its characters."""
    used = set(value.rstrip("="))
    letters = next(a for a in LETTERS if used <= set(a.decode()))
    return np.random.default_rng(len(value)).choice(np.frombuffer(letters, np.uint8), len(value)).tobytes()


def novelty(text: str, start: int, end: int) -> float:
    """Bytes that the string adds to its surroundings and common identifiers, as a share of what a random one adds."""
    around = f"{IDENTIFIERS} {surroundings(text, start, end)}"
    primed = zstandard.ZstdCompressionDict(around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    plain = {"write_checksum": False, "write_content_size": False, "write_dict_id": False}
    compressor = zstandard.ZstdCompressor(level=19, dict_data=primed, **plain)
    value = text[start:end]
    empty, own, random = (len(compressor.compress(data)) for data in (b"", value.encode(), random_like(value)))
    return (own - empty) / (random - empty)


def letter_pairs() -> np.ndarray:
    """How much likelier each letter follows another in common identifiers than in random text, as a logarithm."""
    counts = np.full((26, 26), 0.3)
    for word in IDENTIFIERS.lower().split():
        if word.isalpha() and len(word) < 26:
            np.add.at(counts, (letter_numbers(word)[:-1], letter_numbers(word)[1:]), 1)
    return np.log(26 * counts / counts.sum(axis=1, keepdims=True))


def letter_numbers(value: str) -> np.ndarray:
    codes = np.frombuffer(value.lower().encode(), np.uint8)
    return codes[(codes >= ord("a")) & (codes <= ord("z"))] - ord("a")


PAIRS = letter_pairs()


def may_be_random(value: str) -> bool:
    """Whether a string mixes letters with digits, or has letters alone that form no name.

    A name's parts, each with its capital, are longer than those of random letters, and its letters
    follow each other as in other names.
    """
    if any(c.isdigit() for c in value):
        return any(c.isalpha() for c in value)
    parts, letters = NAME_PART.findall(value), letter_numbers(value)
    if "_" in value or "-" in value or len(letters) < 2:
        return False
    return len(letters) < NAME_PART_LENGTH * len(parts) and PAIRS[letters[:-1], letters[1:]].mean() < NAME_PAIRS


def novel_spans(text: str, known: list[Span]) -> list[Span]:
    """Unpredictable strings that start near after a sensitive word, apart from known secrets.

    They have ``LEAST_LENGTH`` characters or more and start within ``REACH``. Keys of letters
    alone count if they have both cases and no ``_`` or ``-``; others look like names.
    """
    found: list[Span] = []
    seen: set[int] = set()
    for word in SENSITIVE.finditer(text):
        for match in CANDIDATE.finditer(text, word.end(), word.end() + REACH + LEAST_LENGTH):
            start = match.start()
            if start in seen or (found and start < found[-1][2]):
                continue
            seen.add(start)
            end = CANDIDATE.match(text, start).end()
            value = text[start:end]
            if may_be_random(value) and not any(a < end and start < b for a, _, b in known) and novelty(text, start, end) >= LEAST_NOVELTY:
                found.append((start, 3, end))
    return found


def secret_spans(text: str | None) -> list[Span]:
    """All secrets of a text by start, then kind. A null text has none."""
    if not text:
        return []
    known = known_spans(text)
    return sorted(known + novel_spans(text, known))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redacted(text: str | None) -> str | None:
    """The text with a mark in place of every secret; overlapping ones share a mark."""
    spans = secret_spans(text)
    if not spans:
        return text
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], MARK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan(texts: pa.Array) -> pa.Array:
    """Counts of known secrets, a digest of their places, and all spans."""
    rows = []
    for text in texts.to_numpy(zero_copy_only=False):
        spans = secret_spans(text)
        known = [s for s in spans if s[1] < 3]
        counts = np.bincount([kind for _, kind, _ in known], minlength=3).tolist()
        rows.append((*counts, hashlib.sha256(listed(known).encode()).hexdigest(), listed(spans)))
    columns = zip(*rows) if rows else [[]] * 5
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    kinds = [pa.int64()] * 3 + [pa.string()] * 2
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id``, counts by kind, ``base_sha256`` and ``spans`` for every row.

    Spans count code points, end exclusive. A null or empty text has zero counts and
    no spans. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    found = F.arrow_udf(scan, StructType.fromDDL(SCHEMA))
    return documents.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The documents with secrets replaced in ``text``, and ``n_chars`` counted anew where there is one."""

    def clean(texts: pa.Array) -> pa.Array:
        return pa.array(map(redacted, texts.to_numpy(zero_copy_only=False)), pa.string())

    out = documents.withColumn("text", F.arrow_udf(clean, StringType())("text"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else out


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read(spark, tables_dir, "documents"))
