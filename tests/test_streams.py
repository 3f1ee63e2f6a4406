"""Streams that stop and go on, against the batch jobs over the same rows."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from flatstar.plans import reports, stage
from flatstar.streaming import contracts
from flatstar.streaming.sink import BatchSink


@pytest.fixture(scope="module")
def export(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return data, spark.read.parquet(f"{data}/contract_rows.parquet")


def arrive(rows, folder, parts):
    """Add the rows of some sixths of the table to the folder, one file each; the last sixth comes first."""
    for part in parts:
        rows.filter((5 - F.col("row_seq") % 6) == part).coalesce(1).write.mode("append").parquet(folder)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("fail_at", ["firsts", "totals"])
def test_monthly_value_after_a_failure(spark, export, tmp_path, monkeypatch, fail_at):
    data, rows = export
    source, out, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    run = lambda: contracts.run_monthly_value(spark, source, rows.schema, out, checkpoint)
    arrive(rows, source, [0, 1, 2])
    write = BatchSink.write

    def failing(sink, df, name, batch_id):
        if (name, batch_id) == (fail_at, 1):
            raise RuntimeError("stopped for the test")
        write(sink, df, name, batch_id)

    monkeypatch.setattr(BatchSink, "write", failing)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(BatchSink, "write", write)
    run()
    arrive(rows, source, [3, 4, 5])
    got = run()
    assert same(got, reports.monthly_contract_value(spark, data))


def test_state_lies_on_disk(spark, export, tmp_path):
    _, rows = export
    arrive(rows, str(tmp_path / "in"), [0])
    store = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(store)
    for job in (contracts.run_monthly_value, contracts.run_star_ingest):
        checkpoint = tmp_path / job.__name__ / "checkpoint"
        job(spark, str(tmp_path / "in"), rows.schema, str(tmp_path / job.__name__ / "out"), str(checkpoint))
        assert "RocksDBStateStoreProvider" in (checkpoint / "offsets" / "0").read_text()
    assert spark.conf.get(store) == before


def test_ingest_goes_on_where_it_stopped(spark, export, tmp_path):
    _, rows = export
    source, out, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    for parts in ([0, 1], [2, 3, 4], [5]):
        arrive(rows, source, parts)
        got = contracts.run_star_ingest(spark, source, rows.schema, out, checkpoint)
    first = stage.first_versions(rows, ["dataPublicacao", "precoContratual"])
    assert same(got.select(first.columns), first.select(first.columns))


def test_contracts_are_compared_only_after_a_replacement(spark, export, tmp_path):
    _, rows = export
    source, out, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    compared = []
    for part in (0, 5):  # the second arrival has earlier rows of some contracts
        arrive(rows, source, [part])
        got = contracts.run_star_ingest(spark, source, rows.schema, out, checkpoint)
        assert got.count() == got.select("idcontrato").distinct().count()
        compared.append("Window" in got._jdf.queryExecution().toString())
    assert compared == [False, True]


def test_no_python_in_the_plan(spark, export, tmp_path):
    _, rows = export
    arrive(rows, str(tmp_path / "in"), [0])
    firsts = contracts.first_versions_seen(contracts.read_arrivals(spark, str(tmp_path / "in"), rows.schema), {"price": F.col("precoContratual")})
    plan = firsts._jdf.queryExecution().toString()
    assert firsts.isStreaming and "Aggregate" in plan and "Python" not in plan and "Pandas" not in plan
