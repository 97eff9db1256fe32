"""Test the CRF against brute-force enumeration, and quality metrics against reference counts."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect, documents, generate_text
from tillhouse.llm.crf import ChainCrf
from tillhouse.llm.quality import evaluate_quality, train_line_model

STARTS = np.array([1, 0, 0, 0, 0, 1, 1, 0, 0], bool)


def score_label_sequences(model: ChainCrf, features: np.ndarray) -> dict[tuple, float]:
    def score(labels: tuple) -> float:
        transition_scores = (
            model.transitions[pair]
            for pair, is_start in zip(pairwise(labels), STARTS[1:])
            if not is_start
        )
        return features @ model.weights @ labels + sum(transition_scores)

    return {labels: score(labels) for labels in product((0, 1), repeat=len(STARTS))}


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_likelihood_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    params = rng.normal(size=7)
    features = rng.normal(size=(9, 3))
    labels = rng.integers(2, size=9)

    def build_model(params: np.ndarray) -> ChainCrf:
        return ChainCrf(params[:3], params[3:].reshape(2, 2))

    def compute_loss(params: np.ndarray) -> tuple:
        return build_model(params).loss(features, labels, STARTS, np.full(9, 2.0))

    scores = score_label_sequences(build_model(params), features)
    assert tuple(build_model(params).decode(features, STARTS)) == max(
        scores, key=scores.get
    )
    loss, gradient = compute_loss(params)
    assert loss / 2 == pytest.approx(
        np.logaddexp.reduce([*scores.values()]) - scores[tuple(labels)]
    )
    numerical_gradient = [
        (compute_loss(params + step)[0] - compute_loss(params - step)[0]) / 2e-6
        for step in np.eye(7) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def reference_metrics(text: str | None) -> dict:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": sum(byte in b"#*$%&|<>" for byte in data),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_metrics_match_reference_and_verdict_depends_on_content(spark):
    body = f"{generate_text(1, 80)}\nIndeed.\n{generate_text(2, 80)}"
    article = f"Home | News | Contact\n\n{body}\n### SHARE THIS ###"
    mostly_menu = generate_text(3, 20) + "\n" + " | ".join(generate_text(4, 90).split())
    half_repeated = " ".join(
        [generate_text(5, 24), generate_text(6, 48), generate_text(5, 24)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b",
        "c",
        "a a a a",
        "x\nx\n x\n \n \nx",
        "x\nx\n x\n \n \nx",
    ]
    texts += [
        generate_text(7, 49),
        generate_text(7, 50),
        generate_text(8, 200_000),
        article,
        mostly_menu,
        half_repeated,
    ]
    rows = collect(evaluate_quality(documents(spark, [(None, text) for text in texts])))
    assert [row["text"] for row in rows] == texts
    assert all(reference_metrics(row["text"]).items() <= row.items() for row in rows)
    assert [row["kept"] for row in rows[-6:]] == [False, True, True, True, False, True]
    assert rows[-3]["boilerplate_lines"] == [0, 5]


def test_trained_model_rejects_low_quality_text_accepted_by_prior(spark):
    def make_text(n: int) -> str:
        lines = [generate_text(10 * n + line, 90) for line in range(4)]
        return "\n".join(
            lines
            if n % 3
            else [line.replace("a ", "").replace("e ", "") for line in lines]
        )

    docs = documents(spark, [(n, make_text(n)) for n in range(150)])
    label_rows = [(n, int(n % 3 > 0)) for n in range(100)]
    labels_df = spark.createDataFrame(
        [*label_rows, (0, 1), (1, None), (None, 0)], "doc_id long, quality int"
    )
    held_out_df = docs.filter("doc_id >= 100")
    assert all(row["kept"] for row in collect(evaluate_quality(held_out_df)))
    predictions = collect(
        evaluate_quality(
            held_out_df, train_line_model(docs, labels_df, docs_per_label=40)
        )
    )
    assert all(row["kept"] == (row["doc_id"] % 3 > 0) for row in predictions)
