"""Running sums over groups against a plain loop."""

from itertools import groupby

from pyspark.sql import functions as F

from fundscreen.operators.ranking import group_running_sum


def test_running_sums_restart_in_each_group(spark):
    """One group holds most rows; NULL is a group, and order values may be NULL."""
    rows = [("hot" if i % 5 else (None, "b", "c")[i % 3], None if i % 97 == 0 else (i * 37) % 1009, i, i % 4) for i in range(2000)]
    table = spark.createDataFrame(rows, "g string, v int, id int, amount int").repartition(6)
    found = group_running_sum(table, "g", [F.col("v").desc_nulls_last(), "id"], F.col("amount"), "total")
    assert found.columns == [*table.columns, "total"]
    expected = set()
    order = lambda r: (r[0] or "", r[1] is None, -(r[1] or 0), r[2])
    for _, group in groupby(sorted(rows, key=order), key=lambda r: r[0]):
        total = 0
        for r in group:
            total += r[3]
            expected.add((*r, total))
    assert set(map(tuple, found.collect())) == expected
    assert group_running_sum(table.limit(0), "g", ["v"], F.lit(1), "total").count() == 0
