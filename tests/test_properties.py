"""Results do not depend on partitioning, and entities do not affect each other."""

from pundi.plans.balances import BALANCE_RULES, balance_report_frame
from pundi.plans.export import only_sources
from pundi.plans.registers import disbursement_register_frame
from pundi.sources import Ledger
from tests.helpers import data_dir, normalise


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_shuffle_partitions_do_not_change_results(spark):
    ledger = Ledger.parquet(spark, data_dir("sf0.001"))
    rule = BALANCE_RULES["budget_expenditure"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(balance_report_frame(ledger, rule))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(balance_report_frame(ledger, rule))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and sum(one.values()) > 0


def test_many_entities_equal_the_union_of_single_entities(spark):
    ledger = Ledger.parquet(spark, data_dir("sf0.1"))
    sources = sorted(r.source_id for r in ledger.ta_pemda.select("source_id").distinct().collect())
    assert len(sources) >= 2
    for build in [lambda lg: balance_report_frame(lg, BALANCE_RULES["balance_assets"]),
                  disbursement_register_frame]:
        together = _rows(build(ledger))
        apart = sum((_rows(build(only_sources(ledger, [sid]))) for sid in sources), start=type(together)())
        assert together == apart
