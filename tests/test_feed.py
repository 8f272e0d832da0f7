"""Purchase feed jobs compared with SQL, plus strict-mode and rerun behaviour."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickpath.operators import feed as feed_op
from clickpath.plans import feed
from compare import assert_same

CASES = {
    "ingest_purchase_feed": (feed.ingest_purchase_feed, feed.INGEST_PURCHASE_FEED_SQL),
    "upsert_purchases": (feed.upsert_purchases, feed.UPSERT_PURCHASES_SQL),
    "feed_reconciliation": (feed.feed_reconciliation, feed.FEED_RECONCILIATION_SQL),
    "purchase_history": (feed.purchase_history, feed.PURCHASE_HISTORY_SQL),
    "top_campaigns_current_state": (feed.top_campaigns_current_state, feed.TOP_CAMPAIGNS_CURRENT_STATE_SQL),
    "normalize_purchases": (feed.normalize_purchases, feed.NORMALIZE_PURCHASES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, d), d, sql)


def test_strict_normalize_fails_on_bad_time(spark):
    # Made-up feed rows for the test.
    rows = [(1, "P1", "2020-10-15 12:00:00", "$120.50", "True", None),
            (2, "p2", "2020-12-31 23:59:00", "$10.00", "False", None),
            (3, "p3", "2020-09-23 00:00:00", "$1,000.00", "True", None)]
    schema = "feed_id bigint, purchase_id string, purchase_time string, billing_cost string, " \
             "is_confirmed string, received_at timestamp_ntz"
    ok = feed_op.normalize_purchases(spark.createDataFrame(rows, schema), strict=True).orderBy("feed_id").collect()
    assert [r.purchase_id for r in ok] == ["p1", "p2", "p3"]
    assert [str(r.billing_cost) for r in ok] == ["120.50", "10.00", "1000.00"]
    assert [r.is_confirmed for r in ok] == [True, False, True]
    bad = spark.createDataFrame(rows + [(4, "p4", "2020-02-30 10:00:00", "1.00", "true", None)], schema)
    with pytest.raises(ValueError, match="2020-02-30"):
        feed_op.normalize_purchases(bad, strict=True)
    lenient = feed_op.normalize_purchases(bad).where("feed_id = 4").first()
    assert lenient.purchase_time is None and str(lenient.billing_cost) == "1.00"


def test_every_feed_row_lands_once_and_rerun_is_stable(spark, sf01, tmp_path):
    out = str(tmp_path / "feed")
    raw = spark.read.parquet(os.path.join(sf01, "purchase_feed.parquet"))
    for _ in range(2):
        feed_op.ingest_feed(raw, out)
        valid = feed_op.read_valid_records(spark, out)
        bad = feed_op.read_feed_quarantine(spark, out)
        assert valid.count() + bad.count() == raw.count()
        assert valid.join(bad, "feed_id").count() == 0
        assert bad.where(F.col("failed_column").isNull()).count() == 0


def test_loads_with_one_outcome_can_be_read(spark, tmp_path):
    # Made-up feed rows for the test.
    schema = "feed_id bigint, purchase_id string, purchase_time string, billing_cost string, " \
             "is_confirmed string, received_at timestamp_ntz"
    good = (1, "0a1b2c3d-0000-4000-8000-000000000001", "2020-10-15 12:00:00", "$120.50", "True", None)
    for name, row, valid in (("good", good, 1), ("bad", (2, None, None, None, None, None), 0)):
        feed_op.ingest_feed(spark.createDataFrame([row], schema), str(tmp_path / name))
        assert feed_op.read_valid_records(spark, str(tmp_path / name)).count() == valid
        assert feed_op.read_feed_quarantine(spark, str(tmp_path / name)).count() == 1 - valid


def test_upsert_twice_changes_nothing(spark, sf01):
    p = spark.read.parquet(os.path.join(sf01, "user_purchases.parquet"))
    recs = feed_op.valid_feed(spark.read.parquet(os.path.join(sf01, "purchase_feed.parquet")))
    once = feed_op.upsert_purchases(p, recs)
    twice = feed_op.upsert_purchases(once.drop("last_feed_id"), recs)
    assert sorted(once.collect()) == sorted(twice.collect())
    hist = feed_op.purchase_history(p, recs).where("is_current").drop("version", "valid_from", "valid_to",
                                                                       "is_current")
    cur = once.select("purchase_id", "purchase_time", "billing_cost", "is_confirmed")
    assert sorted(hist.collect()) == sorted(cur.collect())
