"""Column profiles of landed tables."""

from tierline.plans.common import new_lakehouse
from tierline.plans.profile import profile, store_profile

SCHEMA = "name string, amount double, tags array<string>, _source_file string"


def test_profile_counts_each_kind_of_value(spark):
    # Made-up values: padded, blank, composed and decomposed letters, both zeros, repeated NaN.
    names = ["a", "a", "A", " a", "a\t", "", " \t", "\n", "é", "é", "\U0001f35c\U0001f35c\U0001f35c", None]
    amounts = [0.0, -0.0, float("nan"), float("nan"), 1.5, None, None, None, None, None, None, None]
    table = spark.createDataFrame([(n, a, [], "f") for n, a in zip(names, amounts)], SCHEMA)
    got = {r.column_name: tuple(r)[2:] for r in profile(table, "t").collect()}
    assert got == {"name": (12, 1, 10, 2, 2, 3), "amount": (12, 7, 3, None, None, None)}


def test_an_empty_table_has_a_row_per_column(spark):
    stored = store_profile({"t": spark.createDataFrame([], SCHEMA)}, new_lakehouse(spark, "profile"))
    assert {tuple(r) for r in stored.collect()} == {("t", "name", 0, 0, 0, 0, 0, None), ("t", "amount", 0, 0, 0, None, None, None)}
