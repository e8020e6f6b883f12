"""Test that casts already partitioned by run reach the feature table without extra shuffles."""

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from feedlake.operators.runs import Run
from feedlake.plans.casts_job import CastsJob
from tests.building import HOUR, MINUTE, NOON, cast, collect_sorted, make_vector


def test_texts_are_shuffled_only_for_deduplication(
    spark, warehouse_of, store, monkeypatch, capsys
):
    def wrap_with_explain(write):
        return lambda self, *args, **kwargs: self._df.explain() or write(
            self, *args, **kwargs
        )

    def embedder(df):
        return df.withColumn("embedding", lit(make_vector(1.0)).cast("array<float>"))

    for name in ("save", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, name, wrap_with_explain(getattr(DataFrameWriter, name))
        )
    casts = [cast(f"h{n}", NOON + n * MINUTE, text="hello") for n in range(180)]
    job = CastsJob(
        warehouse_of(casts=casts * 2), store, 1, embedder=embedder, feature_table="lean"
    )
    job.publish(job.land([Run.at(NOON), Run.at(NOON + HOUR)]))
    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    csv_shuffles, enrichment_shuffles, table_shuffles = (
        plan.count(" Exchange ") for plan in plans
    )
    assert (csv_shuffles, enrichment_shuffles, table_shuffles) == (0, 1, 0)
    assert collect_sorted(
        spark.table("lean").groupBy("batch_tag").count(), "count"
    ) == [(120,), (120,)]
