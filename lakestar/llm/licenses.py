"""License detection using a paragraph classifier whose predictions are verified against templates.

A multinomial logistic regression over the templates' unigrams and bigrams classifies each paragraph as ordinary text,
a license from a known family, or an unknown license. Probabilities are calibrated on a holdout set. A family is
reported only if it meets the confidence threshold and the paragraph also matches one of that family's names or
passages; all other license statements are reported as ``unknown`` for manual review.
"""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lakestar.llm import arrays
from lakestar.llm.executors import prepare_workers
from lakestar.llm.license_templates import (
    LICENSES,
    HARD_NEGATIVES,
    NOTICE_TEMPLATES,
    OTHER_LICENSE_TEMPLATES,
    License,
)

ORDINARY, UNKNOWN = "none", "unknown"
# Minimum fraction of a template's bigrams that a paragraph must contain to match it.
MIN_SIMILARITY = 0.8
# Fraction of correctly classified holdout notices that the confidence threshold may downgrade to unknown.
LOW_CONFIDENCE_FRACTION = 0.002
# A line longer than this is assumed not to be hard-wrapped, so it ends its paragraph.
WRAPPED_LINE_BYTES = 160

_EPOCHS = 12
_BATCH_ROWS = 128
_LEARNING_RATE = 0.4
_WEIGHT_DECAY = 2e-5
_HOLDOUT_FRACTION = 0.25
_FINDING_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "family": pa.string(),
        "license": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
    }
)


class NgramVocabulary:
    """Map the word unigrams and bigrams of a corpus to feature ids. Id 0 is the bias feature, present in every text."""

    def __init__(self, texts: Sequence[str]):
        words = arrays.split_words(
            pa.array(texts, pa.string()), arrays.LOWERCASE_ALNUM_TABLE
        )
        self._vocabulary = words.vocabulary()
        bigram_starts = arrays.span_indices(
            words.bounds[:-1], np.maximum(np.diff(words.bounds) - 1, 0)
        )
        self._pairs = arrays.distinct(
            words.codes[bigram_starts].astype(np.int64) << 32
            | words.codes[bigram_starts + 1]
        )
        self.size = 1 + len(self._vocabulary) + len(self._pairs)

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct feature ids as a ragged array of (values, offsets)."""
        words = arrays.split_words(texts, arrays.LOWERCASE_ALNUM_TABLE)
        word_ids = words.numbered_by(self._vocabulary)
        positions = np.flatnonzero(word_ids < len(self._vocabulary))
        word_ids = word_ids[positions]
        rows = np.searchsorted(words.bounds, positions, "right") - 1

        bigram_starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        bigrams = word_ids[bigram_starts] << 32 | word_ids[bigram_starts + 1]
        bigram_ids = np.searchsorted(self._pairs, bigrams)
        is_known = self._pairs.take(bigram_ids, mode="clip") == bigrams
        bigram_keys = rows[bigram_starts[is_known]] << 32 | (
            1 + len(self._vocabulary) + bigram_ids[is_known]
        )
        bias_keys = np.arange(len(texts) + 1) << 32
        keys = arrays.distinct(
            np.concatenate([bias_keys[:-1], rows << 32 | (1 + word_ids), bigram_keys])
        )
        return keys & 0xFFFFFFFF, np.searchsorted(keys, bias_keys)


@dataclass(frozen=True)
class LicenseModel:
    """A trained license classifier. ``weights`` has shape (n-grams, classes), which depends only on the templates."""

    space: NgramVocabulary
    classes: tuple[str, ...]
    weights: np.ndarray
    min_confidence: float
    templates: dict[str, list[tuple[str, frozenset]]]

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return each paragraph's calibrated class probabilities, in ``classes`` order."""
        return _softmax(_compute_logits(self.weights, *self.space.features(paragraphs)))

    def findings(self, texts: pa.Array) -> pa.Array:
        """Return each text's findings, one per paragraph whose probability of stating a license exceeds 0.5."""
        content, text_offsets = arrays.flatten_texts(texts)
        offsets = _find_paragraph_offsets(content, text_offsets)
        probabilities = self.probabilities(arrays.to_text_array(content, offsets))
        detected = np.flatnonzero(probabilities[:, self.classes.index(ORDINARY)] < 0.5)
        rows = np.searchsorted(text_offsets, offsets[detected], "right") - 1
        findings = [
            {
                "start": start - text_start,
                "end": end - text_start,
                **self._identify(content[start:end].tobytes(), class_probs),
            }
            for start, end, text_start, class_probs in zip(
                offsets[detected],
                offsets[detected + 1],
                text_offsets[rows],
                probabilities[detected],
                strict=True,
            )
        ]
        return arrays.to_list_array(
            pa.array(findings, _FINDING_TYPE),
            np.searchsorted(rows, np.arange(len(text_offsets))),
        )

    def _identify(self, paragraph: bytes, class_probs: np.ndarray) -> dict:
        scored_classes = zip(class_probs.tolist(), self.classes, strict=True)
        probability, family = max(
            (prob, label) for prob, label in scored_classes if label != ORDINARY
        )
        words = _words(paragraph)
        paragraph_ngrams = {*zip(words), *pairwise(words)}
        matches = [
            (len(ngrams & paragraph_ngrams) / len(ngrams), identifier)
            for identifier, ngrams in self.templates.get(family, [])
        ]
        # Break ties by longest identifier, which is the most specific: it includes a version or additional terms.
        similarity, identifier = max(
            matches, key=lambda match: (match[0], len(match[1])), default=(0.0, None)
        )
        if probability < self.min_confidence or similarity < MIN_SIMILARITY:
            family, identifier = UNKNOWN, None
        return {
            "family": family,
            "license": identifier,
            "probability": probability,
            "similarity": similarity,
        }


def fit_license_model(
    docs: DataFrame,
    licenses: Sequence[License] = LICENSES,
    text: str = "text",
    max_background_lines: int = 5000,
    examples_per_class: int = 600,
    seed: int = 0,
) -> LicenseModel:
    """Train on synthetic notices for ``licenses``, with up to ``max_background_lines`` lines of ``docs`` as negatives.

    Notices are augmented with surrounding background lines and random word dropout so that the model learns to detect
    them in running text. A quarter of the examples are held out to fit the softmax temperature and the confidence
    threshold for reporting a family. If there are no usable lines, as in an empty table, ``HARD_NEGATIVES`` is used
    as the background text.
    """
    phrases = [
        (entry, phrase)
        for entry in licenses
        for phrase in (*entry.names, *entry.passages)
    ]
    templates: dict[str, list[tuple[str, frozenset]]] = {}
    for entry, phrase in phrases:
        words = _words(phrase.encode())
        ngrams = frozenset(pairwise(words)) or frozenset(zip(words))
        templates.setdefault(entry.family, []).append((entry.identifier, ngrams))
    notices = [
        notice.format(name)
        for entry in licenses
        for name in entry.names
        for notice in NOTICE_TEMPLATES
    ]
    vocabulary = NgramVocabulary(
        [
            *notices,
            *(phrase for _, phrase in phrases),
            *NOTICE_TEMPLATES,
            *OTHER_LICENSE_TEMPLATES,
            *HARD_NEGATIVES,
        ]
    )

    background = [
        line
        for line in _sample_lines(docs, text, max_background_lines)
        if _is_background_line(line, templates)
    ]
    rng = random.Random(seed)
    examples = list(
        _generate_examples(
            licenses, background or HARD_NEGATIVES, examples_per_class, rng
        )
    )
    rng.shuffle(examples)
    classes = (ORDINARY, UNKNOWN, *templates)
    paragraphs = pa.array([paragraph for paragraph, _ in examples])
    labels = np.array([classes.index(label) for _, label in examples])

    n_holdout = int(_HOLDOUT_FRACTION * len(examples))
    weights = _fit_softmax(
        *vocabulary.features(paragraphs[n_holdout:]),
        labels[n_holdout:],
        (vocabulary.size, len(classes)),
    )
    holdout_logits = _compute_logits(
        weights, *vocabulary.features(paragraphs[:n_holdout])
    )
    temperature, min_confidence = _calibrate(holdout_logits, labels[:n_holdout])
    return LicenseModel(
        vocabulary,
        classes,
        (weights / temperature).astype(np.float32),
        min_confidence,
        templates,
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, text: str = "text"
) -> DataFrame:
    """Add ``findings``, one per paragraph that states a license, and their distinct ``license_families``.

    Each finding has the paragraph's ``start`` and ``end`` byte offsets, its ``family``, the ``license`` of the closest
    template (null if the family is unknown), the top class ``probability`` and the ``similarity`` to that template.
    A paragraph ends at a line that is empty, ends a sentence or is too long to be hard-wrapped. A paragraph that names
    several licenses produces a single finding, labelled as one of them or as unknown. No shuffle is required.

    Null and empty texts have no findings. No id column is needed, and duplicate rows are scanned independently. Empty
    input produces an empty result. Existing columns with the same names as the output columns are overwritten.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf(from_arrow_type(pa.list_(_FINDING_TYPE)))
    def find_licenses(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.findings(texts[rows]) for rows in arrays.iter_text_slices(texts)]
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a downstream filter on the result.
    scanned = docs.withColumn("findings", find_licenses.asNondeterministic()(text))
    return scanned.withColumn(
        "license_families", F.array_sort(F.array_distinct("findings.family"))
    )


def _words(text: bytes) -> list[bytes]:
    return text.translate(arrays.LOWERCASE_ALNUM_TABLE).split()


def _find_paragraph_offsets(
    content: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    newlines = np.flatnonzero(content == ord("\n"))
    line_starts = arrays.distinct(np.concatenate([text_offsets, newlines + 1]))
    starts = line_starts[np.searchsorted(line_starts, newlines, "right") - 1]
    ends = newlines - ((newlines > starts) & (content[newlines - 1] == ord("\r")))
    is_paragraph_end = (
        (ends == starts)
        | (ends - starts > WRAPPED_LINE_BYTES)
        | np.isin(content[ends - 1], list(b".!?"))
    )
    return arrays.distinct(
        np.concatenate([text_offsets, newlines[is_paragraph_end] + 1])
    )


def _sample_lines(docs: DataFrame, text: str, limit: int) -> list[str]:
    """Sample one line from each of the texts with the smallest hashes. Skip very long lines, which slow training."""
    text_hash = F.shiftrightunsigned(F.xxhash64(text), 11)
    lines = F.split(text, "\n")
    line = F.get(lines, (text_hash % F.size(lines)).cast("int"))
    # Prefilter to about four times the limit so that each task does not have to send a full `limit` lines.
    candidates = docs.where(text_hash < 4 * limit / max(docs.count(), 1) * 2.0**53)
    sampled = candidates.select(
        text_hash.alias("draw"), F.make_valid_utf8(line).alias("line")
    )
    valid_lines = sampled.where(F.length("line").between(1, 2000)).distinct()
    return [
        row.line for row in valid_lines.orderBy("draw", "line").limit(limit).collect()
    ]


def _is_background_line(
    line: str, templates: dict[str, list[tuple[str, frozenset]]]
) -> bool:
    """Check whether a line is a safe negative example. The corpus is unlabelled, so possible notices are excluded."""
    line_bigrams = set(pairwise(_words(line.encode())))
    overlapping = (
        ngrams
        for family in templates.values()
        for _, ngrams in family
        if not ngrams.isdisjoint(line_bigrams)
    )
    return "licen" not in line.lower() and all(
        len(ngrams & line_bigrams) < MIN_SIMILARITY * len(ngrams)
        for ngrams in overlapping
    )


def _generate_examples(
    licenses: Sequence[License],
    background: Sequence[str],
    examples_per_class: int,
    rng: random.Random,
) -> Iterator[tuple[str, str]]:
    def add_context(statement: str) -> str:
        before, after = (
            rng.choice(background) if rng.random() < 0.25 else "" for _ in range(2)
        )
        return f"{before} {statement} {after}"

    def generate_statement(entry: License) -> str:
        if entry.names and (not entry.passages or rng.random() < 0.7):
            return rng.choice(NOTICE_TEMPLATES).format(rng.choice(entry.names))
        words = rng.choice(entry.passages).split()
        return " ".join(word for word in words if len(words) < 8 or rng.random() < 0.9)

    licenses_by_family: dict[str, list[License]] = {}
    for entry in licenses:
        licenses_by_family.setdefault(entry.family, []).append(entry)
    yield from ((line, ORDINARY) for line in background)
    for i in range(examples_per_class):
        yield add_context(rng.choice(HARD_NEGATIVES)), ORDINARY
        yield add_context(
            rng.choice(NOTICE_TEMPLATES).format(
                rng.choice(OTHER_LICENSE_TEMPLATES).format(f"x{i}")
            )
        ), UNKNOWN
        for family, family_licenses in licenses_by_family.items():
            yield add_context(generate_statement(rng.choice(family_licenses))), family
        # Use shuffled template words as negatives so that the model learns word order rather than vocabulary alone.
        passage_words = (
            " ".join(rng.choice(entry.passages) for entry in licenses if entry.passages)
            .lower()
            .split()
        )
        yield " ".join(
            rng.sample(passage_words, min(rng.randint(0, 30), len(passage_words)))
        ), ORDINARY


def _compute_logits(
    weights: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return np.add.reduceat(weights.take(features, axis=0), offsets[:-1])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_softmax(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Minimize L2-regularized cross-entropy with AdaGrad, which keeps the step size large for rare n-grams."""
    weights = np.zeros(shape)
    squared_grad_sum = np.full(shape, 1e-4)
    batches = list(pairwise([*range(0, len(labels), _BATCH_ROWS), len(labels)]))
    for start, end in batches * _EPOCHS:
        batch_features, batch_offsets = (
            features[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
        errors = (
            _softmax(_compute_logits(weights, batch_features, batch_offsets))
            - np.eye(shape[1])[labels[start:end]]
        )
        grad_terms = (
            errors.T[:, arrays.offsets_to_row_indices(batch_offsets)] / _BATCH_ROWS
        )
        gradient = (
            np.column_stack(
                [np.bincount(batch_features, terms, shape[0]) for terms in grad_terms]
            )
            + _WEIGHT_DECAY * weights
        )
        squared_grad_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the softmax temperature and confidence threshold fitted on the holdout set.

    The temperature maximizes the likelihood, and the threshold retains nearly all correct family predictions.
    """

    def true_class_probs(temperature: float) -> np.ndarray:
        return _softmax(logits / temperature)[np.arange(len(labels)), labels]

    temperature = max(
        np.geomspace(0.5, 4, 31),
        key=lambda t: np.log(true_class_probs(t) + 1e-12).sum(),
    )
    is_correct_family = (logits.argmax(axis=1) == labels) & (
        labels >= len((ORDINARY, UNKNOWN))
    )
    return float(temperature), float(
        np.quantile(
            true_class_probs(temperature)[is_correct_family], LOW_CONFIDENCE_FRACTION
        )
    )
