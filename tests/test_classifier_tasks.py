"""Test that each classifier task scores a bounded number of casts, regardless of input size."""

from feedlake.learning import text_classifiers
from tests.building import make_df, collect_sorted


def test_partition_size_stays_bounded_for_large_input(spark, tmp_path):
    examples = make_df(
        spark, "text string, label bigint", [(f"w{n}", n) for n in range(500)]
    )
    text_classifiers.train_categories(examples, str(tmp_path))
    casts = spark.range(20_000).selectExpr(
        "string(id) AS hash", "concat('w', id % 500) AS text"
    )
    predictions = text_classifiers._predict(
        casts, text_classifiers._category_terms(), str(tmp_path)
    )
    task_results = predictions.selectExpr(
        "spark_partition_id() AS task", "predicted = hash % 500 AS right"
    )
    _, correct, sizes = zip(
        *collect_sorted(task_results.groupBy("task", "right").count())
    )
    assert all(correct) and sum(sizes) == 20_000 and max(sizes) * 500 < 300_000
