"""Test that totals for deleted dimension members aggregate only their own fact rows."""

from tests.shop import collect_multiset
from tillhouse.plans.restatement import find_deleted_members


def test_fact_rows_of_retained_members_are_not_aggregated(spark):
    before_df = spark.range(12).selectExpr("'m' || id AS name", "id AS member_key")
    after_df = before_df.filter("member_key NOT IN (3, 11)")
    # Summing the prices of a retained member would overflow.
    fact_df = spark.range(100).selectExpr(
        "id % 10 AS link", f"if(id % 10 = 3, 5, {2**62}) AS total_price"
    )
    deleted_df = find_deleted_members(
        before_df, after_df, fact_df, natural="name", key="member_key", link="link"
    )
    assert collect_multiset(deleted_df) == {("m3", 10, 50): 1, ("m11", 0, 0): 1}
