"""Document quality filtering based on the proportion of content versus boilerplate.

A conditional random field (CRF) classifies each line as content or boilerplate using its surface
features and neighbouring lines. All features are language-independent. Scoring runs in a single
pass with no shuffle.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    explode,
    floor,
    length,
    posexplode,
    split,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.crf import ChainCrf
from tillhouse.llm.frames import (
    get_consistent_labels,
    null_to_empty,
    sample_training_docs,
    unpack_struct,
)
from tillhouse.llm.tasks import per_text, texts_to_buffer
from tillhouse.runtime.scratch import materialize

SYMBOLS = "#*$%&|<>"

# Line features and their weights before training. Positive weights favour the content label.
PRIOR_WEIGHTS = {
    "constant": -1.0,
    "log_words": 1.0,
    "log_word_length": 0.0,
    "symbol_share": -40.0,
    "capital_share": -6.0,
    "digit_share": -4.0,
    "mark_share": -3.0,
    "repeat_share": -6.0,
    "ends_sentence": 1.5,
    "repeats_line": -5.0,
    "opens_text": 0.0,
    "closes_text": 0.0,
}
PRIOR_MODEL = ChainCrf(
    np.array([*PRIOR_WEIGHTS.values()]), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

_CHARACTER_CLASSES = {
    "symbol": SYMBOLS,
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "mark": "".join(char for char in string.punctuation if char not in SYMBOLS),
}
_TRAINING_SEQUENCE_LINES = 64
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_share double, boilerplate_lines array<int>"
)


@dataclass(frozen=True)
class Thresholds:
    """Quality thresholds a document must meet to be kept. All bounds are inclusive."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def evaluate_quality(
    docs: DataFrame,
    model: ChainCrf = PRIOR_MODEL,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Add quality metrics and filter flags for each ``text``. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (count of ``#*$%&|<>``).
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that is repeated within the text.
    - ``boilerplate_lines``: zero-based indices of the lines ``model`` classifies as boilerplate.
    - ``content_share``: fraction of word characters in the remaining lines.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``kept``: whether the text passes the base checks and meets the content threshold.

    Null, empty and blank texts score 0 on every metric and fail. Blank lines are not classified.
    Each row, including duplicates, is evaluated independently on its full text. Empty input
    produces empty output.
    """
    metrics = per_text(
        docs.sparkSession, partial(_compute_metrics, model), _METRICS_SCHEMA
    )
    n_words = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    has_enough_content = col("content_share") >= thresholds.min_content_share
    return (
        unpack_struct(docs, metrics)
        .withColumn("base_failed", (n_words < thresholds.min_words) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & has_enough_content)
    )


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_label: int = 1500,
    max_lines: int = 50_000,
    min_boilerplate_docs: int = 20,
    max_boilerplate_chars: int = 120,
) -> ChainCrf:
    """Train the line classifier on documents whose ``quality`` in ``labels`` is 0 or 1.

    Lines inherit their document's label: boilerplate for low quality and content for high quality.
    Short lines found in at least ``min_boilerplate_docs`` documents across the corpus are always
    labelled boilerplate. Training samples ``docs_per_label`` documents per label and uses at most
    ``max_lines`` of their lines, in contiguous sequences. Returns ``PRIOR_MODEL`` if there are no
    usable labels.
    """
    doc_labels = get_consistent_labels(labels, "quality").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_docs = sample_training_docs(docs, materialize(doc_labels), docs_per_label)
    line_features = per_text(
        docs.sparkSession,
        _extract_line_features,
        "array<struct<line: string, features: array<double>>>",
    )
    sequence_id = xxhash64("doc_id", floor(col("position") / _TRAINING_SEQUENCE_LINES))
    is_short = length("one.line") <= max_boilerplate_chars
    lines = materialize(
        sampled_docs.withColumn("lines", line_features)
        .select(
            "doc_id", "label", "weight", posexplode("lines").alias("position", "one")
        )
        .select(
            sequence_id.alias("run"),
            "position",
            "label",
            "weight",
            "one.features",
            when(is_short, xxhash64("one.line")).alias("hash"),
        )
        .orderBy("run", "position")
        .limit(max_lines)
    )

    line_hashes = transform(
        split(null_to_empty("text"), "\n"), lambda line: xxhash64(line)
    )
    shared_line_flags = (
        docs.select(explode(array_distinct(line_hashes)).alias("hash"))
        .join(broadcast(lines.select("hash")), "hash", "left_semi")
        .groupBy("hash")
        .agg((F.count("*") >= min_boilerplate_docs).alias("shared"))
    )
    # Broadcast at most ``max_lines`` hashes. A shuffle join would be skewed: long lines have a null
    # join key and would all go to one task.
    training_data = (
        lines.join(broadcast(shared_line_flags), "hash", "left")
        .withColumn("label", when(col("shared"), 0).otherwise(col("label")))
        .toArrow()
        .sort_by([("run", "ascending"), ("position", "ascending")])
    )
    return PRIOR_MODEL.fit(
        pc.list_flatten(training_data["features"])
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS)),
        training_data["label"].to_numpy(),
        training_data["position"].to_numpy() % _TRAINING_SEQUENCE_LINES == 0,
        training_data["weight"].to_numpy(),
    )


class _LineStats:
    """Statistics for the non-blank lines in a batch of texts, with one array element per line."""

    def __init__(self, texts: pa.Array) -> None:
        lines = pc.split_pattern(texts, "\n")
        trimmed = pc.ascii_trim_whitespace(lines.flatten())
        nonblank = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
        self.text = lines.flatten().take(nonblank)
        self.trimmed = trimmed.take(nonblank)
        self.doc = pc.list_parent_indices(lines).to_numpy()[nonblank]
        self.number = nonblank - lines.offsets.to_numpy()[self.doc]
        self.bounds = np.searchsorted(self.doc, np.arange(len(texts) + 1))
        self.opens_text = np.diff(self.doc, prepend=-1) != 0

        words = pc.ascii_split_whitespace(self.trimmed)
        word_offsets = words.offsets.to_numpy()
        self.n_words = np.diff(word_offsets)
        self.word_chars = _sum_segments(
            pc.utf8_length(words.flatten()).to_numpy(), word_offsets
        )
        is_repeated = _flag_repeated_trigrams(
            _factorize(words.flatten()), np.repeat(self.doc, self.n_words)
        )
        self.n_repeat_words = _sum_segments(is_repeated, word_offsets)

        # Codes are assigned in order of first occurrence, so a line is a duplicate exactly when its
        # code does not increase the running maximum.
        codes = _factorize_pairs(self.doc, _factorize(self.text))
        self.repeats_line = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0

        data, byte_offsets = texts_to_buffer(self.trimmed)
        self.n_of = {
            char_class: _count_bytes(data, byte_offsets, chars)
            for char_class, chars in _CHARACTER_CLASSES.items()
        }

    def per_text(self, counts: np.ndarray) -> np.ndarray:
        """Sum per-line counts into per-text totals."""
        return _sum_segments(counts, self.bounds)

    def features(self) -> np.ndarray:
        """Return the feature matrix: one row per line, with columns in ``PRIOR_WEIGHTS`` order."""
        last_char = pc.utf8_slice_codeunits(pc.utf8_rtrim(self.trimmed, "\"')”’»"), -1)
        features = {
            "constant": np.ones(len(self.doc)),
            "log_words": np.log(self.n_words),
            "log_word_length": np.log(self.word_chars / self.n_words / 5),
            **{
                f"{char_class}_share": count / self.word_chars
                for char_class, count in self.n_of.items()
            },
            "repeat_share": self.n_repeat_words / self.n_words,
            "ends_sentence": np.asarray(
                pc.is_in(last_char, pa.array(list(".!?…。！？")))
            ),
            "repeats_line": self.repeats_line,
            "opens_text": self.opens_text,
            "closes_text": np.diff(self.doc, append=-1) != 0,
        }
        return np.column_stack([features[name] for name in PRIOR_WEIGHTS])


def _compute_metrics(model: ChainCrf, texts: pa.Array) -> pa.Array:
    stats = _LineStats(texts)
    is_content = model.decode(stats.features(), stats.opens_text)
    word_chars = stats.per_text(stats.word_chars)
    boilerplate_offsets = np.append(0, np.cumsum(stats.per_text(~is_content)))
    metrics = {
        "n_words": stats.per_text(stats.n_words),
        "word_chars": word_chars,
        "n_symbols": stats.per_text(stats.n_of["symbol"]),
        "n_dup_lines": stats.per_text(stats.repeats_line),
        "n_repeat_words": stats.per_text(stats.n_repeat_words),
        "content_share": stats.per_text(stats.word_chars * is_content)
        / np.maximum(word_chars, 1),
        "boilerplate_lines": pa.ListArray.from_arrays(
            boilerplate_offsets, stats.number[~is_content].astype(np.int32)
        ),
    }
    return pa.record_batch(metrics).to_struct_array()


def _extract_line_features(texts: pa.Array) -> pa.Array:
    stats = _LineStats(texts)
    features = pa.array(list(stats.features()), pa.list_(pa.float64()))
    line_features = pa.StructArray.from_arrays(
        [stats.text, features], ["line", "features"]
    )
    return pa.ListArray.from_arrays(stats.bounds, line_features)


def _flag_repeated_trigrams(
    word_codes: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by a trigram that is repeated within their document."""
    unigrams = _factorize_pairs(doc_indices, word_codes)
    trigrams = _factorize_pairs(
        _factorize_pairs(unigrams[:-2], unigrams[1:-1]), unigrams[2:]
    )
    # A trigram spanning a document boundary has codes from both documents, so it is always unique.
    starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    is_repeated = np.zeros(len(word_codes), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return is_repeated


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, with one code per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy()


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _factorize(pa.array(left.astype(np.int64) << 32 | right))


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[offsets])


def _count_bytes(data: np.ndarray, offsets: np.ndarray, chars: str) -> np.ndarray:
    is_match = data.tobytes().translate(
        bytes(chr(byte) in chars for byte in range(256))
    )
    return np.diff(
        np.searchsorted(np.flatnonzero(np.frombuffer(is_match, bool)), offsets)
    )
