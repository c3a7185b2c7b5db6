from pyspark.sql import functions as F

from stockwright.operators.joins import repeated_join
from stockwright.session import SLICE_ROWS
from tests.tables import tuples


def test_repeated_join_shuffles_only_summary_and_splits_skewed_key(
    spark, configure, capsys
):
    configure({SLICE_ROWS.key: 10, "spark.sql.autoBroadcastJoinThreshold": -1})
    skewed_df = spark.range(303).selectExpr(
        "id", "id div 300 AS key", "if(id < 300, 300, 3) AS size"
    )
    summary_df = spark.range(2).selectExpr(
        "id AS key", "if(id = 0, 300, 3) AS size", "id + 7 AS n"
    )
    with repeated_join(skewed_df, "key", "size") as join:
        joined_df = join(summary_df).withColumn("task", F.spark_partition_id())
        joined_df.explain()
        assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1
        assert tuples(joined_df, "id", "n") == [(n, 7 + n // 300) for n in range(303)]
        assert max(tuples(joined_df.groupBy("task").count(), "count")) < (120,)
