"""Small test corpora. All text is synthetic."""

import itertools
import random
import re
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ta na ma la ri si to ko mu".split(),
    "bb": "sch ung ber eit ach öl tz pf ün ge".split(),
    "cc": "ла но ви ст ор да же ки му ра".split(),
}
# Output and intermediate column names used by the operators, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = """
    key row _salt count rank fingerprint component_id stays n_words n_removed removed rest kept
    failure_bits spans blob ids decoded length piece start offset sequence_id score LANG_PRED toxic
    grade words host path rule verdict original a.b node registers n_shingles groups n_best pair
    code error total width label_error
""".split()


def split_words(text: str | None) -> list[str]:
    return _WORD_PATTERN.findall(text or "")


def generate_text(num_words: int, seed: object, lang: str = "aa") -> str:
    rng = random.Random(f"{seed}")
    lengths = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


@cache
def huge_text() -> str:
    """Return about 5 MB of synthetic text."""
    return generate_text(850_000, "huge")


def make_edge_case_rows() -> list[tuple]:
    """Return (ID, text) rows with nulls, empty and long texts, and duplicate texts, rows and IDs."""
    shared_text = generate_text(120, "shared")
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, shared_text),
        (5, shared_text),
        (6, shared_text),
        (7, generate_text(70, "first")),
        (7, f"{generate_text(30, 'second')}\n{shared_text}"),
        (None, f"{shared_text} {generate_text(10, 'tail')}"),
        (None, generate_text(60, "nameless")),
        (None, None),
        (-8, "ÉCOLE  naïve words\x1c\x00 é \U0001f600 ▁mark  <|endoftext|> it's 1,2."),
        (2**62, generate_text(40_000, "long")),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict(zip(CONFLICTING_COLUMN_NAMES, itertools.repeat(lit("mine"))))
    )


def assert_preserves_columns(
    input_df: DataFrame, result: DataFrame, output_columns: list[str]
) -> None:
    """Assert that output columns replace same-named input columns and all others are preserved."""
    passthrough_columns = [
        name for name in input_df.columns if name.lower() not in output_columns
    ]
    assert sorted(map(str.lower, result.columns)) == sorted(
        map(str.lower, [*passthrough_columns, *output_columns])
    )
    first_row = result.first().asDict()
    assert {
        first_row[name]
        for name in passthrough_columns
        if name in CONFLICTING_COLUMN_NAMES
    } == {"mine"}


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)


def sort_rows(rows) -> list[tuple]:
    """Sort rows as tuples with nulls first, matching `collect_sorted`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
