"""Alerts for broken promises: reference SQL, file by file, and rows out of load order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from repayflow.plans.sql import load
from repayflow.sources import tables
from repayflow.streaming.promise_alerts import read_promise_alerts, start_promise_alerts
from tests.compare import assert_matches


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)], ids=["in load order", "late files"])
def test_alerts_equal_reference_sql_after_every_stop(spark, sf0001, tmp_path, order):
    contacts = tables.read_contacts(spark, sf0001)
    cuts = [F.col("loaded_at") < "2023-11-01", F.col("loaded_at").between("2023-11-01", "2024-06-14"), F.col("loaded_at") > "2024-06-14"]
    known = tmp_path / "known"
    for n, part in enumerate(order):
        # Repeated deliveries come again with the next file.
        contacts.where(cuts[part]).coalesce(1).write.parquet(f"{tmp_path}/landing/{n}")
        start_promise_alerts(spark, f"{tmp_path}/landing/*", f"{tmp_path}/state", contacts.schema, buckets=2).awaitTermination()
        so_far = contacts.where(F.lit(False))
        for p in order[: n + 1]:
            so_far = so_far.union(contacts.where(cuts[p]))
        folder = f"{known}-{n}"
        so_far.coalesce(1).write.parquet(f"{folder}/files")
        sql = load("broken_promise_alerts").replace("collection_contacts", f"read_parquet('{folder}/files/*.parquet')")
        assert assert_matches(read_promise_alerts(spark, f"{tmp_path}/state"), sql, folder, ["contact_id"]) > 0
