"""License notice detection: MinHash LSH retrieves candidate templates and exact shingle containment verifies them.

A notice is a small part of its document, so matching uses sliding windows. Templates of similar length share a window
size. This gives a lower bound on the Jaccard similarity of a true match, which determines the number of LSH bands.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.blocks import with_computed_columns, to_utf8_bytes
from tallyhouse.llm.license_notices import NOTICES
from tallyhouse.llm.words import PUNCTUATION_SPLIT_TABLE, shingle_hashes, split_words

_LICENSES_SCHEMA = "licenses array<struct<license: string, containment: double, start: long, end: long>>"
# Maximum length of a match relative to its template, to allow for inserted names and years.
_MAX_SPAN_RATIO = 1.25
_WINDOWS_PER_BATCH = 1024
_FILTER_BITS = 18


class LicenseTemplate(NamedTuple):
    """The distinct shingles of a license notice. A match may span at most ``reach`` consecutive shingles of a text."""

    license: str
    shingle_words: int
    shingles: np.ndarray
    reach: int


class LicenseMatch(NamedTuple):
    """A template's best match in a text, with the fraction of its shingles found in words ``start`` to ``end``."""

    license: str
    containment: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    notices: Iterable[tuple[str, str]] = NOTICES,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    band_rows: int = 2,
    max_miss_rate: float = 1e-5,
) -> DataFrame:
    """Add ``licenses``: the best :class:`LicenseMatch` per license in the full ``text``, highest containment first.

    ``notices`` holds (license, notice text) pairs. Matching ignores case and punctuation, and a notice shorter than a
    shingle is treated as a single shingle. A text matches only if it contains at least ``min_containment`` of a
    notice's shingles within 1.25 times the notice's length. The false negative rate is at most ``max_miss_rate``.
    Overlapping matches are resolved by highest containment, then longest span, then license name.

    Texts that are null or have no words get an empty list, and such notices are ignored. Duplicate rows are scanned
    independently, and empty input gives empty output. No shuffle is required.
    """
    templates = [
        template
        for notice in notices
        if (template := _build_template(*notice, shingle_words))
    ]
    templates_by_size = defaultdict(dict)
    for template_id, template in enumerate(templates):
        templates_by_size[template.shingle_words, _window_shape(template.reach)][
            template_id
        ] = template
    indexes = [
        LSHIndex(group, min_containment, band_rows, max_miss_rate)
        for group in templates_by_size.values()
    ]

    def scan_block(texts: pa.Array) -> list:
        words = split_words(texts.to_pylist(), PUNCTUATION_SPLIT_TABLE)
        hashes = words.hashes()
        text_indices = words.text_of_each()
        shingles = {
            length: shingle_hashes(hashes, length)
            for length in {index.shingle_words for index in indexes}
        }
        candidates = {
            (text_idx, template_id)
            for index in indexes
            for first, last, template_id in index.collisions(
                shingles[index.shingle_words]
            )
            for text_idx in range(text_indices[first], text_indices[last] + 1)
        }
        matches = [[] for _ in texts]
        for text_idx, template_id in candidates:
            match = find_best_match(
                hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]],
                templates[template_id],
            )
            if match.containment >= min_containment:
                matches[text_idx].append(match)
        return [list(map(_drop_competing_matches, matches))]

    return with_computed_columns(
        docs, _LICENSES_SCHEMA, scan_block, to_utf8_bytes("text")
    )


def min_lsh_bands(similarity: float, band_rows: int, max_miss_rate: float) -> int:
    """Return the fewest bands that keep the false negative rate within ``max_miss_rate`` at this Jaccard similarity."""
    return (
        1
        if similarity >= 1
        else math.ceil(math.log(max_miss_rate) / math.log1p(-(similarity**band_rows)))
    )


class LSHIndex:
    """A MinHash LSH index over templates that share a window size, identified by template id."""

    def __init__(
        self,
        templates: dict[int, LicenseTemplate],
        min_containment: float,
        band_rows: int,
        max_miss_rate: float,
    ):
        first_template = next(iter(templates.values()))
        self.shingle_words = first_template.shingle_words
        self._stride, self._strides = _window_shape(first_template.reach)
        sizes = np.array([len(template.shingles) for template in templates.values()])
        min_overlap = np.ceil(np.round(min_containment * sizes, 9))
        min_similarity = (
            min_overlap / (self._stride * self._strides + sizes - min_overlap)
        ).min()
        num_bands = min_lsh_bands(min_similarity, band_rows, max_miss_rate)
        self._multipliers = (
            np.random.default_rng(0).integers(
                2**32, size=(band_rows, num_bands, 1), dtype=np.uint32
            )
            | 1
        )

        self._templates_of = defaultdict(list)
        for template_id, template in templates.items():
            for key in self._band_keys(
                self._permuted(template.shingles).min(axis=2)
            ).tolist():
                self._templates_of[key].append(template_id)
        self._keys = np.array(sorted(self._templates_of), np.uint32)
        self._may_be_key = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_key[self._keys >> (32 - _FILTER_BITS)] = True

    def collisions(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (first shingle index, last shingle index, template id) for each window-template band collision."""
        stride = self._stride
        window_size = self._stride * self._strides
        batch_size = _WINDOWS_PER_BATCH * stride
        for start in range(0, len(shingles), batch_size):
            keys = self._band_keys(
                self._signatures(
                    shingles[start : start + batch_size + window_size - stride]
                )
            )
            positions = np.flatnonzero(
                self._may_be_key.take(keys >> (32 - _FILTER_BITS))
            )
            candidate_keys = keys.ravel()[positions]
            is_indexed = (
                self._keys.take(
                    np.searchsorted(self._keys, candidate_keys), mode="clip"
                )
                == candidate_keys
            )
            for position, key in zip(
                positions[is_indexed].tolist(), candidate_keys[is_indexed].tolist()
            ):
                first = start + position % keys.shape[1] * stride
                yield from (
                    (first, min(first + window_size, len(shingles)) - 1, i)
                    for i in self._templates_of[key]
                )

    def _signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures indexed by (row, band, window). Overlapping windows reuse per-stride minima."""
        num_strides = max(-(-len(shingles) // self._stride), self._strides)
        columns = (
            np.pad(shingles, (0, num_strides * self._stride - len(shingles)), "edge")
            .reshape(num_strides, -1)
            .T
        )
        minima = reduce(
            lambda acc, column: np.minimum(acc, column, out=acc),
            map(self._permuted, columns),
        )
        num_windows = num_strides - self._strides + 1
        return reduce(
            np.minimum,
            (
                minima[..., shift : shift + num_windows]
                for shift in range(self._strides)
            ),
        )

    def _permuted(self, shingles: np.ndarray) -> np.ndarray:
        return self._multipliers * (shingles >> 32).astype(np.uint32)

    @staticmethod
    def _band_keys(signatures: np.ndarray) -> np.ndarray:
        return reduce(
            lambda keys, row: (keys + row) * np.uint32(0x9E3779B1),
            signatures,
            np.uint32(0),
        )


def find_best_match(word_hashes: np.ndarray, template: LicenseTemplate) -> LicenseMatch:
    """Return the earliest span of at most ``template.reach`` shingles with the highest containment of the template."""
    shingles = shingle_hashes(word_hashes, template.shingle_words)
    in_template = (
        template.shingles.take(
            np.searchsorted(template.shingles, shingles), mode="clip"
        )
        == shingles
    )
    hits = list(
        zip(np.flatnonzero(in_template).tolist(), shingles[in_template].tolist())
    )
    best = LicenseMatch(template.license, 0.0, 0, 0)
    window_counts = Counter()
    left = 0
    for position, shingle in hits:
        window_counts[shingle] += 1
        while hits[left][0] <= position - template.reach:
            evicted, left = hits[left][1], left + 1
            window_counts[evicted] -= 1
            if not window_counts[evicted]:
                del window_counts[evicted]
        if (
            containment := len(window_counts) / len(template.shingles)
        ) > best.containment:
            best = LicenseMatch(
                template.license,
                containment,
                hits[left][0],
                position + template.shingle_words,
            )
    return best


def _build_template(
    license_id: str, notice_text: str | None, shingle_words: int
) -> LicenseTemplate | None:
    hashes = split_words(
        [(notice_text or "").encode()], PUNCTUATION_SPLIT_TABLE
    ).hashes()
    if not (length := min(shingle_words, len(hashes))):
        return None
    shingles = shingle_hashes(hashes, length)
    return LicenseTemplate(
        license_id, length, np.unique(shingles), int(_MAX_SPAN_RATIO * len(shingles))
    )


def _window_shape(max_span: int) -> tuple[int, int]:
    """Return (stride, strides per window) such that any ``max_span`` consecutive shingles fall within one window."""
    stride = 1 << max(max_span // 2, 1).bit_length()
    return stride, -(-(max_span - 1) // stride) + 1


def _drop_competing_matches(found: Sequence[LicenseMatch]) -> list[LicenseMatch]:
    selected = []
    for match in sorted(
        found, key=lambda match: (-match.containment, match.start - match.end, match)
    ):
        if not any(
            m.license == match.license or m.start < match.end and match.start < m.end
            for m in selected
        ):
            selected.append(match)
    return selected
