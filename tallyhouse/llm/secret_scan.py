"""Secret detection and redaction using three regex patterns and a random-token classifier.

Two character-level Markov models are trained on labelled samples, one for random strings and one
for ordinary identifiers. A long token is flagged as a secret if it is far more likely under the
first model.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    xxhash64,
)

from tallyhouse.llm.batches import apply_text_kernel
from tallyhouse.llm.corpus import temp_column_name, text_or_empty, replace_text

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"
PLACEHOLDER = "[SECRET]"

# Each kind maps to (pattern, capture group of the secret, minimum length of that group).
_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
_CANDIDATE_PATTERN = re.compile(r"([A-Za-z0-9+/_-]{16,})={0,2}")

# Model alphabet: a start-of-string symbol plus the characters allowed in candidate tokens.
_START_SYMBOL = "^"
_ALPHABET = _START_SYMBOL + string.ascii_letters + string.digits + "+/_-"
_CHAR_CODE_TABLE = bytes.maketrans(_ALPHABET.encode(), bytes(range(len(_ALPHABET))))
_MARKOV_ORDER = 2

# Common key encodings: hex, base32, base36, base62 and base64.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)
# Words that are common in identifiers, regardless of the corpus domain.
_PROGRAM_WORDS = """
    abstract access account adapter application array async backup buffer build cache callback
    check class client column command config connection context controller count create customer
    database default delete display document download element error event exception export factory
    file filter format function get group handler header http image index input item java job json
    key layout length library list load manager map max message method module name network next
    number object option output package parse path pool project property provider proxy public
    query queue request resource response result review row schema service session set size source
    status string system table task template test thread timeout type update upload user utility
    value version view window with worker write zone
""".split()

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (secret vs. identifier) of each character given the previous two."""

    log_ratios: np.ndarray

    def score(self, token: str) -> float:
        """Return the log-likelihood ratio (nats) of a token of ASCII alphanumerics and ``+/_-``."""
        codes = _encode_chars(_START_SYMBOL * _MARKOV_ORDER + token)
        ngram_indices = tuple(
            codes[shift : shift + len(token)] for shift in range(_MARKOV_ORDER + 1)
        )
        return float(self.log_ratios[ngram_indices].sum())


def train(samples: DataFrame) -> SecretModel:
    """Fit both models on the ``sample`` and ``is_secret`` columns, skipping rows with nulls.

    Transitions are counted in Spark. At most 2 x 67^3 rows are collected, regardless of the number
    of samples.
    """
    padded = concat(
        lit(_START_SYMBOL * _MARKOV_ORDER),
        regexp_replace("sample", "[^A-Za-z0-9+/_-]", ""),
    )
    ngrams = regexp_extract_all(padded, lit(f"(?=(.{{{_MARKOV_ORDER + 1}}}))"))
    transitions = samples.select("is_secret", explode(ngrams).alias("step")).dropna()
    ngram_counts = transitions.groupBy("is_secret", "step").count().toArrow()
    counts = np.zeros((2, *[len(_ALPHABET)] * (_MARKOV_ORDER + 1)))
    ngram_indices = (
        _encode_chars("".join(ngram_counts["step"].to_pylist()))
        .reshape(-1, _MARKOV_ORDER + 1)
        .T
    )
    counts[(ngram_counts["is_secret"].to_numpy().astype(int), *ngram_indices)] = (
        ngram_counts["count"].to_numpy()
    )
    identifier_probs, secret_probs = map(_transition_probabilities, counts)
    return SecretModel(np.log(secret_probs / identifier_probs).astype(np.float32))


def _encode_chars(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode().translate(_CHAR_CODE_TABLE), np.uint8)


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Interpolate with the lower-order model so unseen transitions get a non-zero probability."""
    if counts.ndim == 0:
        return np.array(1 / len(_ALPHABET))
    lower_order = _transition_probabilities(counts.sum(axis=0))
    smoothed = (counts + 10 * lower_order) / (counts.sum(axis=-1, keepdims=True) + 10)
    return 0.7 * smoothed + 0.3 * lower_order


def generate_labelled_samples(
    documents: DataFrame, samples_per_label: int = 10_000, max_documents: int = 1000
) -> DataFrame:
    """Generate about ``samples_per_label`` synthetic samples per label for an unlabelled corpus.

    Secrets are drawn from common key alphabets. Negative samples are identifiers built from the
    words of at most ``max_documents`` documents, so the corpus's languages don't score as random.
    """
    num_doc_ids = max(1, documents.agg(approx_count_distinct("doc_id")).first()[0])
    pairs_per_document = ceil(samples_per_label / min(num_doc_ids, max_documents))
    sampled_documents = documents.where(
        pmod(xxhash64("doc_id"), lit(num_doc_ids)) < 2 * max_documents
    )
    sampled_texts = (
        sampled_documents.select(text_or_empty().alias("text"))
        .orderBy(xxhash64("text"))
        .limit(max_documents)
    )

    def generate_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_generate_samples(text, pairs_per_document))
                for text in batch.to_pylist()
            ]
        )

    pairs = sampled_texts.select(
        apply_text_kernel(col("text"), "array<string>", lambda: generate_batch).alias(
            "pairs"
        )
    )
    exploded = pairs.select(posexplode("pairs").alias("number", "sample"))
    return exploded.select("sample", (col("number") % 2 == 0).alias("is_secret"))


def _generate_samples(text: str, num_pairs: int) -> Iterator[str]:
    """Yield alternating synthetic secrets and ordinary identifiers."""
    rng = random.Random(text)
    document_words = re.findall(r"\b[A-Za-z][a-z]{1,20}\b", text) or _PROGRAM_WORDS
    for _ in range(num_pairs):
        yield "".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(16, 48)))
        vocabulary = rng.choice((document_words, _PROGRAM_WORDS))
        parts = rng.choices(vocabulary, k=rng.randint(2, 5))
        if rng.random() < 0.2:
            parts.append(str(rng.choice((rng.randrange(100), rng.randint(1990, 2040)))))
        convert_case = rng.choice((str.lower, str.lower, str.capitalize, str.upper))
        yield rng.choice(("", "", "_", "-", "/")).join(map(convert_case, parts))


def scan(documents: DataFrame, model: SecretModel, threshold: float = 8.0) -> DataFrame:
    """Add a ``secrets`` column of spans with ``kind``, ``start`` and ``end`` fields.

    Offsets are in code points and ``end`` is exclusive. The kinds are ``assign`` (a password, token
    or key assignment, from its name to the end of its value), ``access`` (an access key ID),
    ``hex`` (a long hex string) and ``random`` (a token of 16 or more characters that scores above
    ``threshold``). Spans are ordered by start, then by kind, and spans of different kinds may
    overlap. Each row is scanned independently and in full. Null texts have no spans.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans = [
            _find_secret_spans(text, model, threshold) for text in texts.to_pylist()
        ]
        return pa.array(spans, _ARROW_SPANS_TYPE)

    return documents.withColumn(
        "secrets", apply_text_kernel(col("text"), _SPANS_TYPE, lambda: scan_batch)
    )


def redact(
    documents: DataFrame, model: SecretModel, threshold: float = 8.0
) -> DataFrame:
    """Replace the secrets that ``scan`` detects with ``PLACEHOLDER``.

    For assignments, only the value is replaced. Nulls and texts without secrets are unchanged.
    """
    redacted_column = temp_column_name()

    def redact_batch(texts: pa.Array) -> pa.Array:
        find_value_spans = partial(
            _find_secret_spans, model=model, threshold=threshold, values_only=True
        )
        texts_with_spans = (
            (text, find_value_spans(text)) for text in texts.to_pylist()
        )
        return pa.array(
            [
                _redact_spans(text, spans) if spans else None
                for text, spans in texts_with_spans
            ],
            "str",
        )

    redacted = documents.withColumn(
        redacted_column, apply_text_kernel(col("text"), "string", lambda: redact_batch)
    )
    return replace_text(redacted, coalesce(redacted_column, "text")).drop(
        redacted_column
    )


def _find_secret_spans(
    text: str, model: SecretModel, threshold: float, values_only: bool = False
) -> list[Span]:
    spans = [
        (kind, *match.span(group if values_only else 0))
        for kind, (pattern, group, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    tokens = _CANDIDATE_PATTERN.finditer(text)
    spans += [
        (MODEL_KIND, *token.span())
        for token in tokens
        if model.score(token[1]) > threshold
    ]
    return sorted(spans, key=lambda span: span[1])


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    segments, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return PLACEHOLDER.join([*segments, text[cursor:]])
