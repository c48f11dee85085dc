"""Detect candidate credentials in individual texts. Candidates are classified later using the whole corpus."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type


@dataclass(frozen=True)
class Detector:
    """A detection rule that finds leftmost, non-overlapping regex matches and drops values below ``min_length``.

    Attributes:
        pattern: Regex valid in both RE2 and Python, with ASCII character classes and case folding. The secret is the
            named group ``value``, or the whole match if there is no such group.
        is_base: Whether a match is reported on format alone. Other matches are reported only if they are live.
        needs_randomness: Whether the value must look randomly generated, because no context marks it as a secret.
    """

    kind: str
    pattern: str
    min_length: int = 1
    is_base: bool = False
    needs_randomness: bool = False


# Base detectors: assignments to secret-like names, cloud access key ids and long hex strings. Additional detectors:
# passwords in URLs, bearer tokens, PEM private keys, and any long run of token characters.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        is_base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", min_length=16, is_base=True),
    Detector("hex", r"[0-9a-f]{32,}", is_base=True),
    Detector("url", r"://[^\x00-\x20:/@]+:(?P<value>[^\x00-\x20:/@]+)@", min_length=8),
    Detector(
        "bearer",
        r"(?i:bearer)\x20+(?P<value>[A-Za-z0-9+/_.=~-]+)",
        min_length=16,
        needs_randomness=True,
    ),
    Detector(
        "key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?P<value>[A-Za-z0-9+/=\x20\x09-\x0D]+)",
        min_length=64,
    ),
    Detector("opaque", r"[A-Za-z0-9+/_-]{24,}={0,2}", needs_randomness=True),
)

# Common placeholders used instead of real secrets.
_PLACEHOLDER = re.compile(
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|123456|(.)\1{5}"
)
_UUID = re.compile(r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")
_CHAR_CLASS_RUN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "detector": pa.int32(),
            "end": pa.int64(),
            "value_start": pa.int64(),
            "value_end": pa.int64(),
            "digest": pa.binary(),
            "looks_live": pa.bool_(),
        }
    )
)


def looks_live(value: str) -> bool:
    """Return whether a value has enough Shannon entropy to be a real secret and is not a placeholder."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= min(
        3.0, 0.75 * math.log2(len(value))
    ) and not _PLACEHOLDER.search(value)


def looks_generated(value: str) -> bool:
    """Return whether digits and letters alternate as in a random string, rather than in words, paths or a UUID."""
    runs = _CHAR_CLASS_RUN.findall(value)
    n_digit_runs = sum(run.isdigit() for run in runs)
    return (
        2 <= n_digit_runs <= 0.6 * len(runs)
        and len(value) <= 3.5 * len(runs)
        and not _UUID.search(value)
    )


def find_candidates(
    text: Column | str, detectors: Sequence[Detector] = DETECTORS
) -> Column:
    """Scan each full text and return matches with code point offsets and a SHA-256 digest instead of the raw value."""

    @F.arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        # Prefilter with RE2: it rules out most texts at a few nanoseconds per byte, but cannot give code point offsets.
        masks = [
            pc.match_substring_regex(texts, detector.pattern).fill_null(False)
            for detector in detectors
        ]
        has_match = np.column_stack([np.asarray(mask) for mask in masks])
        candidates = [[]] * len(texts)
        for row in np.flatnonzero(has_match.any(axis=1)):
            matched_detectors = {
                int(index): detectors[index] for index in np.flatnonzero(has_match[row])
            }
            candidates[row] = list(_find_matches(texts[row].as_py(), matched_detectors))
        return pa.array(candidates, _CANDIDATES_TYPE)

    return scan(text)


def _find_matches(text: str, detectors: dict[int, Detector]) -> Iterator[tuple]:
    """Yield all base matches, plus other matches whose value is less than half covered by earlier matches."""
    covered = bytearray(len(text))
    for index, detector in detectors.items():
        pattern = re.compile(detector.pattern, re.ASCII)
        for match in pattern.finditer(text):
            value_start, value_end = match.span(pattern.groupindex.get("value", 0))
            value = text[value_start:value_end]
            if len(value) < max(detector.min_length, 1) or (
                detector.needs_randomness and not looks_generated(value)
            ):
                continue
            if detector.is_base or 2 * covered.count(1, value_start, value_end) < len(
                value
            ):
                covered[value_start:value_end] = b"\1" * len(value)
                digest = hashlib.sha256(value.encode()).digest()
                yield match.start(), index, match.end(), value_start, value_end, digest, looks_live(
                    value
                )
