"""Task-level processing: record shuffles lose no data, and task retries do not change results."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starwright.llm import parcels, queries
from starwright.llm.packing import pack_documents
from starwright.llm.parcels import RecordShuffle
from starwright.llm.substring_dedup import remove_repeated_spans
from starwright.sources.tables import materialize
from tests.llm.corpus import make_documents, random_text
from tests.support import collect_rows, settings


@pytest.fixture(scope="module")
def sound(spark):
    rows = [
        (n, f"{random_text(n, 20)} {random_text(1000 + n % 150, 40)}")
        for n in range(400)
    ]
    return materialize(make_documents(spark, rows, 2)).df


@pytest.fixture
def flaky(spark, sound):
    """Yield the ``sound`` documents with a UDF that fails each task partway through its first attempt."""

    @F.udf("string")
    def fail_first_attempt(doc_id, text):
        if doc_id % 100 == 99 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up failure")
        return text

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        yield sound.withColumn("text", fail_first_attempt("doc_id", "text"))


def test_shuffle_sends_all_records_of_a_bucket_to_one_task(spark):
    record_dtype = np.dtype([("pair", "u4", (2,)), ("number", "i8")])

    def emit_records(batches):
        for batch in batches:
            records = np.zeros(len(batch), record_dtype)
            records["number"] = batch["id"].to_numpy()
            records["pair"][:, 1] = 2 * records["number"]
            yield records["number"] % 3, records

    def aggregate_bucket(records):
        return [len(records)], [records["number"].sum()], [records["pair"].sum()]

    shuffle = RecordShuffle.of(
        spark.range(9000, numPartitions=4), emit_records, record_dtype, buckets=5
    )
    expected_sums = [sum(range(bucket, 9000, 3)) for bucket in range(3)]
    assert collect_rows(
        shuffle.deliver(aggregate_bucket, "records long, numbers long, pairs long")
    ) == [(3000, value, 2 * value) for value in expected_sums]


def test_multi_stage_shuffle_respects_fan_out_limit(spark, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    record_dtype = np.dtype([("number", "i8")])

    def emit_records(batches):
        for batch in batches:
            yield batch["id"].to_numpy() % 11, batch["id"].to_numpy().view(record_dtype)

    def aggregate_bucket(records):
        return ([records["number"].sum()],)

    shuffle = RecordShuffle.of(
        spark.range(9000, numPartitions=9), emit_records, record_dtype, buckets=11
    )
    assert (
        max(
            count
            for _, count in shuffle.df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 3
    )
    expected = [(sum(range(bucket, 9000, 11)),) for bucket in range(11)]
    assert sorted(
        collect_rows(shuffle.deliver(aggregate_bucket, "total long"))
    ) == sorted(expected)


def test_substring_dedup_is_unaffected_by_task_retries_and_multi_stage_shuffle(
    sound, flaky, monkeypatch
):
    expected = collect_rows(remove_repeated_spans(sound))
    assert collect_rows(remove_repeated_spans(flaky)) == expected
    monkeypatch.setattr(parcels, "FAN_OUT", 2)
    assert collect_rows(remove_repeated_spans(flaky)) == expected


def test_packing_is_unaffected_by_task_retries(sound, flaky):
    actual_df, expected_df = (
        pack_documents(df, queries.load_word_encoder(), 1, 512, 4)
        for df in (flaky, sound)
    )
    assert collect_rows(actual_df) == collect_rows(expected_df)
