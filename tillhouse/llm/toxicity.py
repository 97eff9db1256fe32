"""A toxicity classifier trained by weak supervision.

1. Labelling functions (voters) based on lexicons and regexes vote on every document. If some
   documents are labelled, additional lexicons are mined from their discriminative words and stems.
2. Spark counts each combination of votes over the whole corpus, and a generative label model
   estimates the voters' accuracies and correlations from those counts.
3. A logistic regression is fitted to the label model's posterior, using the votes and
   discriminative terms as features, including terms that no voter covers.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    struct,
)

from tillhouse.llm.fitting import minimise, sigmoid
from tillhouse.llm.frames import (
    join_lookup,
    get_consistent_labels,
    sample_training_docs,
)
from tillhouse.llm.label_model import LabelModel, fit_label_model
from tillhouse.llm.tasks import CHUNK_BYTES, chunks, per_text
from tillhouse.llm.toxicity_voters import (
    VOTERS,
    Voter,
    remove_redundant_terms,
    cast_votes,
    count_terms,
)
from tillhouse.llm.words import normalize_text, shingle_hashes
from tillhouse.runtime.scratch import materialize

# There are at most 2 ** MAX_VOTERS combinations of votes, regardless of corpus size.
MAX_VOTERS = 20
MAX_TERMS = 500
STEM_LENGTHS = range(4, 9)

_MIN_TERM_PRECISION = 0.7
_MIN_TERM_DOCS = 3
# Cap each term's hits per document, since repetition within one document is weak evidence.
_COUNTED_HITS_PER_DOC = 3
# Long texts get a few hits by chance, so the mined lexicon backs three voters, defined as
# (min_hits, min_share): any hit, repeated hits, and a high hit rate relative to text length.
_MINED_VOTERS = {
    "mined": (1, 0.0),
    "mined_repeatedly": (2, 0.0),
    "mined_densely": (2, 1 / 200),
}
# Significance level that a term's association with toxic documents must meet to enter the lexicon.
_LEXICON_CHANCE = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier whose ``features`` are the voters, followed by individual terms."""

    features: tuple[Voter, ...]
    weights: np.ndarray
    intercept: float
    label_model: LabelModel


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with the probability (0 to 1) that ``text`` as a whole is toxic.

    The score depends only on the text, so duplicate rows get the same score and ids may be null.
    Null and empty texts get the low baseline score of a text with no active features. Empty input
    produces empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(cast_votes(model.features, texts) @ model.weights + model.intercept)
        )

    return docs.withColumn(
        "toxicity", per_text(docs.sparkSession, score_batch, "double")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
    scored_df = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored_df.filter(col("toxicity") < threshold).select("row.*")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = VOTERS,
    docs_per_label: int = 2000,
) -> ToxicityModel:
    """Train a model on the votes for all ``docs`` and optional ``labels`` (``doc_id``, ``toxic``).

    The label model uses every document. The mined lexicon and the classifier are each fitted on
    at most ``docs_per_label`` documents per class. Null labels, conflicting labels and labels with
    no matching document are ignored. If ``docs`` is empty, the model scores every text low.
    """
    if len(voters) > (max_base_voters := MAX_VOTERS - len(_MINED_VOTERS)):
        raise ValueError(
            f"there may be at most {max_base_voters} voters beside the mined ones"
        )
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    if labels is None:
        lexicon, gold_labels_df = (), texts.select(
            "doc_id", lit(0).alias("label")
        ).limit(0)
    else:
        gold_labels_df = materialize(
            get_consistent_labels(labels, "toxic").join(texts, "doc_id", "left_semi")
        )
        lexicon = _mine_lexicon(_sample_examples(texts, gold_labels_df, docs_per_label))
    mined_voters = (
        Voter(name, lexicon, min_hits, min_share=min_share)
        for name, (min_hits, min_share) in _MINED_VOTERS.items()
    )
    voters = (*voters, *mined_voters)

    vote_mask = per_text(spark, partial(_compute_vote_masks, voters), "long").alias(
        "ballot"
    )
    votes_df = materialize(
        join_lookup(
            texts.select("doc_id", vote_mask), col("doc_id"), gold_labels_df, "label"
        )
    )
    vote_counts = (
        votes_df.groupBy("ballot", col("label").cast("double")).count().toArrow()
    )
    vote_counts = vote_counts.rename_columns(["ballot", "label", "count"])
    vote_counts = vote_counts.sort_by([("ballot", "ascending"), ("label", "ascending")])
    votes = _unpack_votes(vote_counts["ballot"], len(voters))
    label_model = fit_label_model(
        votes, vote_counts["count"].to_numpy(), vote_counts["label"].to_numpy()
    )

    @arrow_udf("double")
    def compute_posterior(vote_masks: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(_unpack_votes(vote_masks, len(label_model.parents)))
        )

    soft_label = coalesce(
        col("label").cast("double"), compute_posterior("ballot")
    ).alias("belief")
    soft_labels_df = materialize(votes_df.select("doc_id", soft_label))
    hard_labels_df = soft_labels_df.withColumn(
        "label", (col("belief") >= 0.5).cast("int")
    )
    examples = _sample_examples(texts, hard_labels_df, docs_per_label)
    terms = _find_discriminative_terms(examples)
    features = (*voters, *(Voter(term, (term,)) for term in terms))
    return ToxicityModel(
        features, *_fit_classifier(examples, features, len(voters)), label_model
    )


def _compute_vote_masks(voters: Sequence[Voter], texts: pa.Array) -> pa.Array:
    """Pack the votes for each text into an integer bitmask."""
    return pa.array(cast_votes(voters, texts) @ (1 << np.arange(len(voters))))


def _unpack_votes(vote_masks: pa.Array, n_voters: int) -> np.ndarray:
    return vote_masks.to_numpy()[:, None] >> np.arange(n_voters) & 1


def _sample_examples(
    texts: DataFrame, labels: DataFrame, docs_per_label: int
) -> DataFrame:
    """Sample training examples and drop most near-duplicates using a single MinHash.

    Near-duplicates would otherwise make all of their words look discriminative.
    """

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        hashes_per_doc = (
            shingle_hashes(normalize_text(text).split(), 5)
            for text in texts.to_pylist()
        )
        return pa.array(
            [int(hashes.min()) if len(hashes) else 0 for hashes in hashes_per_doc],
            pa.int64(),
        )

    sample_df = sample_training_docs(texts, labels, docs_per_label)
    minhash = per_text(texts.sparkSession, compute_minhashes, "long").alias(
        "least_shingle"
    )
    sanitized_row = struct("*").withField("text", make_valid_utf8("text"))
    return materialize(
        sample_df.select("label", minhash, sanitized_row.alias("row"))
        .groupBy("label", "least_shingle")
        .agg(F.min("row").alias("row"))
        .select("row.*")
    )


def _find_discriminative_terms(examples: DataFrame) -> list[str]:
    """Return words and stems that occur mostly in toxic documents, most discriminative first."""
    counts_schema = "term string, label int, weight double, n_docs long, n_hits long"
    counts_df = (
        examples.select("text", "label", "weight")
        .mapInArrow(_count_terms_by_label, counts_schema)
        .groupBy("term")
        .agg(
            expr("sum(label * n_docs) AS n_toxic"),
            expr("sum(label * n_hits) * max(label * weight) AS toxic"),
            expr("sum((1 - label) * n_hits) * max((1 - label) * weight) AS clean"),
        )
        .filter(
            f"n_toxic >= {_MIN_TERM_DOCS} AND toxic >= {_MIN_TERM_PRECISION} * (toxic + clean)"
        )
    )
    ranked_df = counts_df.orderBy(expr("clean - toxic"), -F.length("term"), "term")
    return [row.term for row in ranked_df.take(MAX_TERMS)]


def _count_terms_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document counts and capped hit counts per label for every word and stem."""
    for batch in batches:
        for chunk_slice in chunks(pc.binary_length(batch["text"]), 4 * CHUNK_BYTES):
            chunk = batch[chunk_slice]
            word_counts = _count_words(chunk["text"])
            term_counts = pa.concat_tables(
                [
                    word_counts,
                    *(_count_stems(word_counts, length) for length in STEM_LENGTHS),
                ]
            )
            postings = pa.table(chunk.drop_columns("text")).take(term_counts["row"])
            capped_hits = pc.min_element_wise(
                term_counts["hits"], _COUNTED_HITS_PER_DOC
            )
            postings = postings.append_column(
                "term", term_counts["term"]
            ).append_column("hits", capped_hits)
            grouped = postings.group_by(["term", "label", "weight"], use_threads=False)
            counts = grouped.aggregate([("hits", "count"), ("hits", "sum")])
            column_mapping = {"hits_count": "n_docs", "hits_sum": "n_hits"}
            yield from counts.rename_columns(column_mapping).to_batches()


def _count_words(texts: pa.Array) -> pa.Table:
    """Count words per text, returning the ``term``, the text's ``row`` index and the ``hits``."""
    word_counts = [Counter(normalize_text(text).split()) for text in texts.to_pylist()]
    word_lists = pa.array(map(list, word_counts), pa.list_(pa.string()))
    hits = pa.array(
        [count for counts in word_counts for count in counts.values()], pa.int64()
    )
    return pa.table(
        {
            "term": word_lists.flatten(),
            "row": pc.list_parent_indices(word_lists),
            "hits": hits,
        }
    )


def _count_stems(word_counts: pa.Table, stem_length: int) -> pa.Table:
    longer_words = word_counts.filter(
        pc.greater(pc.utf8_length(word_counts["term"]), stem_length)
    )
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(longer_words["term"], 0, stem_length), "+", ""
    )
    stemmed = longer_words.set_column(0, "term", stems)
    stem_counts = stemmed.group_by(["term", "row"], use_threads=False).aggregate(
        [("hits", "sum")]
    )
    return stem_counts.rename_columns({"hits_sum": "hits"})


def _mine_lexicon(examples: DataFrame) -> tuple[str, ...]:
    """Greedily select discriminative terms that each cover previously uncovered toxic examples."""
    candidates = _find_discriminative_terms(examples)

    def count_hits(texts: pa.Array) -> pa.Array:
        term_counts = [
            list(counts.items()) for counts, _ in count_terms(candidates, texts)
        ]
        return pa.array(term_counts, pa.map_(pa.string(), pa.int32()))

    hits_col = per_text(examples.sparkSession, count_hits, "map<string, int>").alias(
        "hits"
    )
    rows = examples.select("label", F.length("text").alias("size"), hits_col).collect()
    clean_chars = sum(row.size for row in rows if not row.label)
    uncovered_sizes = {index: row.size for index, row in enumerate(rows) if row.label}
    postings = defaultdict(dict)
    for index, row in enumerate(rows):
        for term, count in row.hits.items():
            postings[term][index] = min(count, _COUNTED_HITS_PER_DOC)

    def is_significant(term: str, base_rate: float) -> bool:
        """Test whether the share of hits in uncovered texts significantly exceeds ``base_rate``."""
        uncovered_hits = [
            count for index, count in postings[term].items() if index in uncovered_sizes
        ]
        n_clean_hits = sum(
            count for index, count in postings[term].items() if not rows[index].label
        )
        log_p_bound = math.log(
            math.comb(sum(uncovered_hits) + n_clean_hits, n_clean_hits)
        ) + sum(uncovered_hits) * math.log(base_rate)
        return len(uncovered_hits) >= _MIN_TERM_DOCS and log_p_bound < math.log(
            _LEXICON_CHANCE
        )

    lexicon: list[str] = []
    while uncovered_chars := sum(uncovered_sizes.values()):
        significant_terms = (
            term
            for term in candidates
            if is_significant(term, uncovered_chars / (uncovered_chars + clean_chars))
        )
        if (term := next(significant_terms, None)) is None:
            break
        lexicon.append(term)
        for index in postings[term]:
            uncovered_sizes.pop(index, None)
    return remove_redundant_terms(lexicon)


def _fit_classifier(
    examples: DataFrame, features: Sequence[Voter], n_voters: int
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept by minimising cross-entropy on the ``belief`` soft labels."""

    def get_active_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(np.flatnonzero, cast_votes(features, texts)), pa.list_(pa.int64())
        )

    active_features = per_text(
        examples.sparkSession, get_active_features, "array<long>"
    ).alias("active")
    training_data = (
        examples.select("doc_id", "belief", "weight", active_features)
        .toArrow()
        .sort_by("doc_id")
    )
    # Add one synthetic clean example with no active features. The last column is the intercept.
    design_matrix = np.zeros((len(training_data) + 1, len(features) + 1))
    design_matrix[:, -1] = 1
    for row, feature_indices in zip(design_matrix, training_data["active"].to_pylist()):
        row[feature_indices] = 1
    soft_labels = np.append(training_data["belief"], 0)
    sample_weights = np.append(training_data["weight"], 1)
    # Terms get a stronger L2 penalty: they are numerous and were selected on these same examples.
    l2_penalties = np.array(
        [0.05] * n_voters + [2.0] * (len(features) - n_voters) + [0.05]
    )

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = design_matrix @ weights
        loss = sample_weights @ (np.logaddexp(0, log_odds) - soft_labels * log_odds)
        gradient = (sample_weights * (sigmoid(log_odds) - soft_labels)) @ design_matrix
        return loss + l2_penalties @ weights**2 / 2, gradient + l2_penalties * weights

    weights = minimise(compute_loss_and_gradient, np.zeros(len(l2_penalties)))
    return weights[:-1], float(weights[-1])
