"""Tests for the label model on simulated votes and the classifier on held-out documents.

The abusive texts are synthetic test data.
"""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect, documents, generate_text
from tillhouse.llm.label_model import fit_label_model
from tillhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tillhouse.llm.toxicity_voters import (
    VOTERS,
    Voter,
    remove_redundant_terms,
    cast_votes,
)


def test_label_model_recovers_precisions_and_correlated_voters_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    vote_rates = np.where(
        y_true[:, None],
        [0.8, 0.6, 0.7, 0.5, 0.4, 0.1],
        [0.02, 0.05, 0.01, 0.03, 0.15, 0.1],
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(y_true)) < 0.02)]
    ).astype(int)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(vote_patterns, counts, np.full(len(counts), np.nan))
    assert model.prevalence == pytest.approx(0.2, abs=0.02)
    assert model.precisions == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.03
    )
    assert model.parents[6] == 4 or model.parents[4] == 6
    correlated, independent = model.posterior(
        np.array([[0, 0, 0, 0, 1, 0, 1], [1, 0, 1, 0, 0, 0, 0]])
    )
    assert correlated < 0.1 and independent > 0.9


def test_voters_match_words_stems_phrases_and_patterns():
    voters = [
        *VOTERS,
        Voter("with_ending", ("zork+",)),
        Voter("any_ending", ("zork*",)),
    ]
    expected = {
        "You're such an IDIOT.": {"insults", "personal_attack"},
        "idiotic, pathetic scum": {
            "insults",
            "contempt",
            "dehumanising",
            "sustained_abuse",
        },
        "f*ck it, I will kill you": {"masked_profanity", "threats"},
        "a foolproof dumbbell from Scunthorpe": set(),
        "zork": {"any_ending"},
        "“Zorks”": {"any_ending", "with_ending"},
    }
    for text, votes in zip(expected, cast_votes(voters, pa.array(list(expected)))):
        assert {voter.name for voter, vote in zip(voters, votes) if vote} == expected[
            text
        ]


def test_voter_enforces_minimum_share_of_matching_words():
    voter = Voter("dense", ("zork",), min_hits=2, min_share=0.25)
    texts = [
        "",
        "zork",
        "zork, zork",
        "zork zork" + " and" * 6,
        "zork zork" + " and" * 7,
    ]
    assert cast_votes([voter], pa.array(texts))[:, 0].tolist() == [
        False,
        False,
        True,
        True,
        False,
    ]


def test_removes_terms_covered_by_a_stem():
    assert remove_redundant_terms(["zorks", "zork", "zorke+", "zork+", "grxl+"]) == (
        "zork",
        "zork+",
        "grxl+",
    )


def test_learns_stem_despite_incidental_matches_in_long_clean_texts(spark):
    def make_text(n: int) -> str:
        n_words, n_hits = {0: (40, 4), 1: (900, 1 + (n % 5 == 0))}.get(n % 8, (40, 0))
        return " ".join(
            [generate_text(n, n_words), *(f"grxl{k}{n}" for k in range(n_hits))]
        )

    label_rows = [(n, int(n % 8 == 0)) for n in range(320)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int").coalesce(1)
    model = train_toxicity_model(
        documents(spark, [(n, make_text(n)) for n in range(320)]), labels_df
    )
    holdout_df = documents(
        spark, [(n, make_text(n).replace("grxl", "grxlo")) for n in range(320, 400)]
    )
    retained_ids = [row["doc_id"] for row in collect(drop_toxic(holdout_df, model))]
    assert retained_ids == [n for n in range(320, 400) if n % 8]


def test_learns_out_of_lexicon_terms_from_labels(spark):
    toxic_phrases = {0: "stupid worthless scum", 1: "grxl{n}a and grxl{n}o"}
    texts = [
        f"{generate_text(n, 40)} {toxic_phrases.get(n % 8, '').format(n=n)} {generate_text(-n, 9)}"
        for n in range(400)
    ]
    docs_df = documents(
        spark,
        [*enumerate(texts), (1, texts[1]), *((None, text) for text in EDGE_CASE_TEXTS)],
    )
    label_rows = [
        *((n, int(n % 8 < 2)) for n in range(300)),
        (2, 1),
        (3, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int").coalesce(1)
    model = train_toxicity_model(docs_df, labels_df, docs_per_label=120)

    unlabelled = [
        *((n, texts[n]) for n in range(300, 400)),
        (400, f"{generate_text(0, 200_000)} {toxic_phrases[0]}"),
    ]
    edge_cases = [(None, text) for text in EDGE_CASE_TEXTS]
    retained = collect(drop_toxic(documents(spark, unlabelled + edge_cases), model))
    assert [tuple(row.values()) for row in retained] == [
        row for row in unlabelled if row[0] % 8 >= 2
    ] + edge_cases


def test_classifier_learns_terms_correlated_with_votes_without_labels(spark):
    toxic_phrases = [
        "you idiot, pathetic scum",
        "stupid trash, shut up",
        "worthless moron, get lost",
    ]
    texts = [
        generate_text(n, 40) + (f" {toxic_phrases[n % 3]} grxl" if n % 5 == 0 else "")
        for n in range(300)
    ]
    model = train_toxicity_model(documents(spark, enumerate(texts)))
    test_df = documents(
        spark, enumerate(["so far so good", "grxl", "pathetic idiot scum grxl"])
    )
    clean, correlated, toxic = (
        row["toxicity"] for row in collect(score_toxicity(test_df, model))
    )
    assert 0 < clean < correlated and clean < 0.1 and 0.9 < toxic <= 1
