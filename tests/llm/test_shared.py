import pyarrow as pa

from rollcall.llm.shared import BATCH_ROWS, Scratch


def test_stored_tables_never_clash(spark):
    scratch = Scratch(spark)
    kept = scratch.write(spark.range(3))
    for k in range(12):
        table = scratch.write(spark.range(k))
        assert table.count() == k
        if k % 2:
            scratch.drop(table)
        del table
    assert kept.count() == 3


def test_workers_get_few_rows_at_a_time(spark):
    def lengths(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["rows"])

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    stored = Scratch(spark).write(spark.range(0, 5_000, 1, 1).mapInArrow(lengths, "rows bigint"))
    assert [r["rows"] for r in stored.collect()] == [BATCH_ROWS] * 5
    assert spark.conf.get(setting) == before
