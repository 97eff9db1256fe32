"""Test the corpus queries and pipeline on sample tables with edge-case rows and on empty tables."""

import hashlib
import html
import os
import re
import struct
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.llm.test_decontamination import reference_leaks
from tests.llm.test_line_dedup import reference_line_dedup as plain_line_dedup
from tests.llm.test_simhash import reference_groups
from tillhouse.llm import queries, reference_sql
from tillhouse.runtime.scratch import materialize

TABLES = ("documents", "pages", "benchmark", "labels")


@pytest.fixture(scope="module", params=["sample", "empty"])
def folder(request, data_dir, tmp_path_factory) -> str:
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{generate_text(n, 60)}\n{generate_text(0, 55)}" for n in range(1, 7)),
    ]
    urls = [None, "", "no scheme", "HTTP://A.Example.ORG", "x://com/de/?q#f"]
    edge_case_rows = {
        "documents": [{"doc_id": -n, "text": text} for n, text in enumerate(texts, 1)],
        "pages": [{"page_id": -n, "url": url} for n, url in enumerate(urls, 1)],
        "benchmark": [{"item_id": None, "text": None}],
        "labels": [{"doc_id": -1}],
    }
    output_dir = tmp_path_factory.mktemp(request.param)
    for name in TABLES:
        sample = pq.read_table(data_dir / "sf0.01" / f"{name}.parquet")
        table = pa.concat_tables(
            [sample, pa.Table.from_pylist(edge_case_rows[name], sample.schema)]
        )
        pq.write_table(
            table if request.param == "sample" else table[:0],
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def to_tuples(table: pa.Table, *columns: str) -> list[tuple]:
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def read(folder: str, table: str, *columns: str) -> list[tuple]:
    return to_tuples(pq.read_table(f"{folder}/{table}.parquet"), *columns)


def token_ids(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch([text or "" for text in texts])
    ]


@pytest.mark.parametrize(
    ("query", "statement", "own_columns"),
    [
        (
            queries.license_scan,
            reference_sql.BASIC_LICENSE_PHRASES,
            ["labels", "score"],
        ),
        (queries.line_dedup, reference_sql.DEDUPLICATED_LINES, []),
        (queries.url_verdicts, reference_sql.URL_VERDICTS, []),
        (
            queries.quality_verdicts,
            reference_sql.QUALITY_METRICS,
            ["kept", "content_share"],
        ),
    ],
    ids=["licenses", "lines", "urls", "quality"],
)
def test_query_matches_reference_sql(spark, folder, query, statement, own_columns):
    result = query(spark, folder).toArrow()
    assert_same_rows(result.drop_columns(own_columns), run_sql(statement, folder))
    if "kept" in own_columns:
        quality_labels = dict(read(folder, "labels", "doc_id", "quality"))
        correct = [
            kept == quality_labels[doc_id]
            for doc_id, failed, kept in to_tuples(
                result, "doc_id", "base_failed", "kept"
            )
            if doc_id in quality_labels
            and not failed
            and zlib.crc32(b"%d" % doc_id) % 5 == 0
        ]
        assert sum(correct) >= 0.95 * len(correct)


def test_simhash_groups(spark, folder):
    groups = reference_groups(read(folder, "documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{fingerprint:016x}", group) for doc_id, fingerprint, group in groups
    ]
    assert sorted(to_tuples(queries.simhash_groups(spark, folder).toArrow())) == sorted(
        expected
    )


def test_token_digests(spark, folder):
    docs = read(folder, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(docs, token_ids([text for _, text in docs]))
    ]
    assert sorted(to_tuples(queries.token_digests(spark, folder).toArrow())) == sorted(
        expected
    )


def test_page_texts(spark, folder):
    expected = []
    for page_id, url, page in read(folder, "pages"):
        article = "".join(re.findall("(?s)<article>(.*?)</article>", page or ""))
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected.append((page_id, url, text, len(text)))
    assert sorted(to_tuples(queries.page_texts(spark, folder).toArrow())) == sorted(
        expected
    )


def test_benchmark_leaks(spark, folder):
    items, expected = read(folder, "benchmark"), []
    for doc_id, text in read(folder, "documents", "doc_id", "text"):
        leaks = reference_leaks(text, items)
        item_ids = ",".join(map(str, sorted(leaks)))
        expected.append(
            (doc_id, bool(leaks), len(leaks), max(leaks.values(), default=0), item_ids)
        )
    assert sorted(
        to_tuples(queries.benchmark_leaks(spark, folder).toArrow())
    ) == sorted(expected)


def test_toxicity_scores_generalize_to_held_out_labels(spark, folder):
    rows = to_tuples(queries.toxicity_scores(spark, folder).toArrow())
    assert sorted(row[:1] for row in rows) == sorted(
        read(folder, "documents", "doc_id")
    )
    toxicity_labels = dict(read(folder, "labels", "doc_id", "toxic"))
    confusion_matrix = Counter()
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
        confusion_matrix[toxicity_labels.get(doc_id), predicted] += held_out
    assert confusion_matrix[1, 1] >= 2 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )
    assert (
        not queries.read_training_labels(spark, folder)
        .filter("crc32(string(doc_id)) % 5 = 0")
        .count()
    )


def test_shard_assignments(spark, folder):
    result = queries.shard_assignments(spark, folder).toArrow()
    docs = [
        (i, (text or "").encode())
        for i, text in read(folder, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows", None) for doc_id, data in docs
    ]
    assert sorted(to_tuples(result.drop_columns(["shard", "slot"]))) == sorted(expected)
    assert set(to_tuples(result, "slot", "shard")) == {
        divmod(n, 24) for n in range(len(docs))
    }


def test_each_pipeline_stage_consumes_previous_output(spark, folder, monkeypatch):
    stage_dfs = []

    def materialize_and_record(df):
        stage_dfs.append(materialize(df))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_record)
    tokens = corpus_pipeline.run(spark, folder).toArrow()
    input_df = queries.read_table(spark, folder, "documents")
    assert [df.dtypes for df in stage_dfs[:-1]] == [input_df.dtypes] * 4
    non_toxic, line_deduped, near_deduped, decontaminated = (
        to_tuples(df.toArrow(), "doc_id", "text") for df in stage_dfs[:-1]
    )

    retention_counts = Counter(
        (toxic, i in dict(non_toxic))
        for i, toxic in read(folder, "labels", "doc_id", "toxic")
    )
    assert (
        retention_counts[0, True] >= 50 * retention_counts[0, False]
        and retention_counts[1, False] >= 2 * retention_counts[1, True]
    )
    assert sorted(line_deduped) == sorted(
        row[:2] for row in plain_line_dedup(non_toxic, max)
    )
    assert stage_dfs[1].filter("n_chars != length(text)").isEmpty()
    canonical_ids = {group for _, _, group in reference_groups(line_deduped)}
    assert sorted(near_deduped) == sorted(
        row for row in line_deduped if row[0] in canonical_ids
    )
    items = read(folder, "benchmark")
    assert sorted(decontaminated) == sorted(
        row for row in near_deduped if not reference_leaks(row[1], items)
    )
    encoded = zip(decontaminated, token_ids([text for _, text in decontaminated]))
    assert sorted(to_tuples(tokens)) == sorted(
        (row[0], ids, len(ids), True) for row, ids in encoded
    )
