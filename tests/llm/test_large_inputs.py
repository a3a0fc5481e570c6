"""Test that potentially quadratic steps scale linearly with document and corpus size."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from halfstar.llm.exchange import MESSAGE_SCHEMA, Exchange
from halfstar.llm.splices import splice_spans
from halfstar.runtime.files import ship_package
from tests.support import sum_plan_metric


@pytest.mark.parametrize("kind", ["string", "binary"])
def test_splices_100k_spans_in_10mb_value_within_time_limit(spark, kind):
    df = spark.range(100_000, 100_001).selectExpr(
        f"{kind}(repeat(repeat('x', 99) || 'y', id)) AS whole",
        "transform(sequence(1L, id), n -> struct(100 * n - 100 AS start, 100 * n - 1 AS end)) AS spans",
    )
    start_time = time.monotonic()
    assert df.select(
        splice_spans(df, col("whole"), "spans").cast("string")
    ).collect() == [("y" * 100_000,)]
    assert time.monotonic() - start_time < 30


def test_relayed_exchange_delivers_same_records_with_fewer_shuffle_bytes(spark):
    n_groups, n_records = 900, 600
    ship_package(spark)

    def measure_shuffle_bytes(exchange):
        def pack_messages(group):
            sender = group["id"][0].as_py()
            receivers = np.random.default_rng(sender).integers(n_groups, size=n_records)
            return exchange.pack(sender, receivers, sender * n_groups + receivers)

        def count_correctly_routed(messages):
            senders, records = exchange.unpack(messages)
            n_correct = np.sum(
                records["route"] == senders * n_groups + messages["to"][0].as_py()
            )
            return messages.from_pydict({"right": [n_correct]})

        sent = (
            spark.range(n_groups)
            .groupBy("id")
            .applyInArrow(pack_messages, MESSAGE_SCHEMA)
        )
        delivered = (
            exchange.deliver(sent)
            .applyInArrow(count_correctly_routed, "right long")
            .agg(F.sum("right"))
        )
        assert delivered.collect() == [(n_groups * n_records,)]
        return sum_plan_metric(delivered, "Exchange", "dataSize")

    record_dtype = np.dtype([("route", np.uint32)])
    direct_bytes, relayed_bytes = (
        measure_shuffle_bytes(Exchange.among(n_groups, record_dtype, limit))
        for limit in (n_groups, 10)
    )
    assert relayed_bytes < direct_bytes / 2
