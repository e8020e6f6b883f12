"""Test that large CSV files are split across tasks, using synthetic valid and malformed files."""

import gzip

import pytest
from pyspark.sql.functions import spark_partition_id

from feedlake.sources import header_csv
from tests.building import collect_sorted, session_settings

VALID_CSV = "a,b\n" + "".join(
    f'{n},"say ""{n}"", é"\n\n#{n}, x \n{n}\n,,\n' for n in range(500)
)
# File name -> (CSV text, whether the file can be split at line boundaries).
CSV_FILE_CASES = {
    "plain [1].csv": (VALID_CSV + "cut", True),
    "windows.csv": ("\ufeff" + VALID_CSV.replace("\n", "\r\n"), True),
    "line breaks.csv": (VALID_CSV + '1,"two\n3,lines"\n', False),
    "spaces.csv": (VALID_CSV + "  \n1,2\n", False),
    "open quote.csv": (VALID_CSV + '1,"cut', False),
    "packed.csv.gz": (VALID_CSV, False),
}


@pytest.mark.parametrize("name", CSV_FILE_CASES)
def test_partitioned_read_matches_whole_file_read(spark, tmp_path, monkeypatch, name):
    text, is_splittable = CSV_FILE_CASES[name]
    content = gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
    (tmp_path / name).write_bytes(content)
    headers = header_csv.read_headers(spark, [f"file:{tmp_path}/{name}"])
    expected = header_csv.CsvRecords(spark, headers).rows.collect()
    monkeypatch.setattr(
        header_csv, "_MAX_WHOLE_BYTES", len(content) // 8, raising=False
    )
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(len(content) // 8)}
    ):
        df = header_csv.CsvRecords(spark, headers).rows
        assert sorted(map(repr, df.collect())) == sorted(map(repr, expected))
        partition_sizes = collect_sorted(
            df.groupBy(spark_partition_id()).count(), "count"
        )
    assert partition_sizes[-1][0] < len(expected) / 4
    assert (
        "Repartition" not in df._jdf.queryExecution().analyzed().toString()
    ) == is_splittable
