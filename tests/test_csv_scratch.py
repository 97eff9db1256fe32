"""Tests for compression of the scratch files written while reading a CSV snapshot."""

from unittest.mock import patch

from tests.shop import collect_multiset
from tillhouse.runtime.scratch import materialize
from tillhouse.sources import csv_files


def test_multiline_csv_is_materialized_with_zstd(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_text('line_no,note\n1,"two\nlines"\n2,plain\n')
    materialized_dfs = []

    def materialize_spy(df, **options):
        materialized_dfs.append(materialize(df, **options))
        return materialized_dfs[-1]

    with patch.object(csv_files, "materialize", materialize_spy):
        notes_df = csv_files.read_csv_snapshot(spark, str(path), ["note"])
    assert collect_multiset(notes_df) == {(1, "two\nlines"): 1, (2, "plain"): 1}
    [scratch_files] = (
        df.inputFiles() for df in materialized_dfs if "toggled" in df.columns
    )
    assert scratch_files and all(
        name.endswith(".zstd.parquet") for name in scratch_files
    )
