"""Publishing generated purchases and their clickstream as paired gzip CSV shards."""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from clickpath.plans.publish import PUBLISH_PURCHASES_SQL, publish_purchases
from clickpath.sources.csv_files import read_purchase_shards
from compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publish_purchase_table_matches_sql(spark, tmp_path, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = publish_purchases(spark, data_dir, str(tmp_path))
    assert_same(got, data_dir, PUBLISH_PURCHASES_SQL)
    batches = {r.batch for r in got.collect()}
    for b in batches:
        assert len(glob.glob(os.path.join(str(tmp_path), "user_purchases", "*", f"batch={b}", "*.csv.gz"))) == 1
        assert len(glob.glob(os.path.join(str(tmp_path), "mobile_app_clickstream", "*", f"batch={b}", "*.csv.gz"))) == 1
