import re
from datetime import datetime

from crmscope.plans.offers import cross_sell_recommendations


def test_candidate_offers_are_not_shuffled(spark, tmp_path):
    # made-up purchases: customer 1 lacks product 30, which both other buyers of product 10 have
    bought = [(1, 10), (1, 20), (2, 10), (2, 30), (3, 10), (3, 20), (3, 30)]
    rows = [(i, c, p, 5.0, datetime(2024, 1, 1)) for i, (c, p) in enumerate(bought)]
    spark.createDataFrame(rows, "transaction_id bigint, customer_id bigint, product_id bigint, transaction_amount_local double, "
                                "ingested_at timestamp").write.parquet(str(tmp_path / "fact_transactions"))
    spark.createDataFrame([(30, "Reports")], "product_id bigint, product_name string").write.parquet(str(tmp_path / "dim_product"))
    offers = cross_sell_recommendations(spark, str(tmp_path))
    assert sorted(map(tuple, offers.collect())) == [(1, 1, 30, "Reports", 10, 2 / 3), (2, 1, 20, None, 10, 2 / 3)]
    plan = offers._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(customer_id#\d+L?, also#", plan)
    assert "SortAggregate" not in plan
