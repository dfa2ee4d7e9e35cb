"""Streaming jobs under redelivery, disorder and crashes."""

import datetime
import random
import uuid
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from basketry.incremental.change_log import MAX_LOG_DIRS, AppendLog
from basketry.incremental.revised_panel import RevisedPanel
from basketry.plans import streams, streams_sql
from basketry.plans.refresh_sql import FULL_REFRESH
from basketry.scale import skew
from basketry.sources.store import TableStore
from basketry.sources.tables import SCHEMAS, read_table
from basketry.streaming.deliveries import DeliveryRefresh
from basketry.streaming.quotes import LiveIndex, MonthlyPrices, PriceJumps, QuoteIngest
from basketry.streaming.revisions import RevisedIndex
from tests.support import (
    make_arrow_table,
    assert_rows,
    assert_same_table,
    make_df,
    run_sql,
    make_session,
)

# Per job: its feed, the table it starts from, and each result with the SQL that states it.
JOBS = {
    QuoteIngest: (
        "price_quotes",
        [],
        lambda job: {streams_sql.STREAM_QUOTE_INGEST: job.counts()},
    ),
    MonthlyPrices: (
        "price_quotes",
        [],
        lambda job: {streams_sql.STREAM_MONTHLY_PRICES: job.prices.read()},
    ),
    PriceJumps: (
        "price_quotes",
        [],
        lambda job: {streams_sql.STREAM_PRICE_JUMPS: job.alerts.read()},
    ),
    LiveIndex: (
        "price_quotes",
        ["basket_wide"],
        lambda job: {streams_sql.STREAM_LIVE_INDEX: job.index.read()},
    ),
    RevisedIndex: (
        "panel_revisions",
        ["basket_panel"],
        lambda job: {streams_sql.STREAM_REVISED_INDEX: job.index.read()},
    ),
    DeliveryRefresh: (
        "delivery_lines",
        [],
        lambda job: {
            streams_sql.STREAM_DELIVERY_REFRESH: job.status.read().drop("refusal"),
            FULL_REFRESH: job.comparison.read(),
        },
    ),
}


def ingest_batch(job, folder, table, rows):
    """Let rows arrive as one file, and run the job until it has caught up."""
    inbox = Path(folder, "inbox")
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table], rows), inbox / f"{uuid.uuid4().hex}.parquet"
    )
    stream = job.store.spark.readStream.schema(SCHEMAS[table]).parquet(str(inbox))
    job.start(stream).awaitTermination()


def get_output_tables(owner):
    """All tables that a job writes."""
    for part in vars(owner).values():
        if isinstance(part, AppendLog):
            yield part
        elif isinstance(part, RevisedPanel):
            yield from get_output_tables(part)


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_a_crash_in_mid_batch_loses_and_doubles_nothing(
    spark, awkward_dir, tmp_path, kind
):
    table, starts_from, results = JOBS[kind]

    def restarted():
        tables = (read_table(spark, awkward_dir, name) for name in starts_from)
        return kind(TableStore(spark, f"{tmp_path}/store"), *tables)

    def append_then_crash(log, version, rows):
        AppendLog.append(log, version, rows)
        raise OSError("crashed after the first write")

    # In random order, copies of a row fall into different batches and old rows follow new ones.
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet").to_pylist()
    random.Random(5).shuffle(rows)
    ingest_batch(restarted(), tmp_path, table, rows[0::3])
    doomed = restarted()
    for log in get_output_tables(doomed):
        log.append = partial(append_then_crash, log)
    with pytest.raises(StreamingQueryException, match="crashed"):
        ingest_batch(doomed, tmp_path, table, rows[1::3])
    ingest_batch(restarted(), tmp_path, table, rows[2::3])

    for sql, result in results(restarted()).items():
        assert_same_table(result.toArrow(), run_sql(awkward_dir, sql))


def test_a_late_quote_withdraws_and_changes_alerts(spark, tmp_path):
    def quote(quote_id, day, price):
        moment = datetime.datetime(2024, 1, day)
        return (quote_id, 1, "milk", 1, moment, moment, price, 1.0, False, None)

    job = PriceJumps(TableStore(spark, f"{tmp_path}/store"))
    ingest_batch(
        job,
        tmp_path,
        "price_quotes",
        [quote(1, 1, 1.0), quote(2, 3, 2.0), quote(3, 5, 0.9)],
    )
    assert_rows(
        job.alerts.read().select("quote_id", "previous_quote_id"), [(2, 1), (3, 2)]
    )
    ingest_batch(
        job,
        tmp_path,
        "price_quotes",
        [quote(4, 2, 1.5), quote(5, 4, 1.9), quote(2, 3, 2.0)],
    )
    assert_rows(job.alerts.read().select("quote_id", "previous_quote_id"), [(3, 5)])
    assert any(
        (tmp_path / "store/checkpoint/state").rglob("*.changelog")
    ), "state is in RocksDB"


def make_milk_quotes(days):
    """One quote a day in one series, each at twice the price of the day before."""
    return [
        (day, 1, "milk", 1, datetime.datetime(2024, 1, day), None, 2.0**day)
        for day in days
    ]


@pytest.fixture
def session(spark):
    """A session in which ten quotes make a series hot."""
    return make_session(spark, {skew.HOT_ROWS_SETTING: "10"})


@pytest.fixture
def probes(session, monkeypatch):
    """The hot items found by each search in ``session`` that had files to read."""
    found, probe = [], skew._probe

    def recorded(key_rows, *limits):
        hot = probe(key_rows, *limits)
        if key_rows.sparkSession is session and key_rows.inputFiles():
            found.append([group["item"] for group in hot])
        return hot

    monkeypatch.setattr(skew, "_probe", recorded)
    return found


def test_the_history_is_probed_only_once_a_series_can_be_hot(session, tmp_path, probes):
    for first_day, expected in [(1, []), (5, []), (9, [["milk"]])]:
        job = PriceJumps(TableStore(session, f"{tmp_path}/store"))
        ingest_batch(
            job,
            tmp_path,
            "price_quotes",
            make_milk_quotes(range(first_day, first_day + 4)),
        )
        assert probes == expected
    alerts = job.alerts.read().select("quote_id", "previous_quote_id")
    assert_rows(alerts, [(day, day - 1) for day in range(2, 13)])


def test_a_history_of_unknown_lengths_is_always_probed(session, tmp_path, probes):
    job = PriceJumps(TableStore(session, str(tmp_path)))
    earlier = make_df(session, "price_quotes", make_milk_quotes(range(1, 11)))
    job.history.append(0, earlier.selectExpr("*", "0L AS batch_id"))
    for batch_id in (1, 2):
        job.apply_batch(
            make_df(session, "price_quotes", make_milk_quotes([10 + batch_id])),
            batch_id,
        )
    assert probes == [["milk"]] * 2


def test_new_quotes_are_judged_without_being_joined_to_themselves(spark, tmp_path):
    job = PriceJumps(TableStore(spark, str(tmp_path)))
    plans = []
    job.alerts.upsert = lambda _, rows, remove_if: plans.append(
        rows._jdf.queryExecution()
    )
    job.apply_batch(make_df(spark, "price_quotes", make_milk_quotes([1, 2])), 0)
    plan = plans[0].executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "struct(" not in plan.split("Exchange")[1]


def test_unusable_and_repeated_quotes_change_no_alert(any_spark, tmp_path):
    moment = datetime.datetime(2024, 1, 2)
    unusable = [
        (11, 1, None, 1, moment, None, 5.0),
        (12, 1, "milk", None, moment, None, 5.0),
        (13, 1, "milk", 1, moment, None, None),
        (14, 1, "milk", 1, moment, None, 0.0),
    ]
    known_id = [(1, 1, "milk", 1, moment, None, 5.0)]
    job = PriceJumps(TableStore(any_spark, f"{tmp_path}/store"))
    for rows in (unusable, make_milk_quotes([1, 3, 3]), known_id + unusable):
        ingest_batch(job, tmp_path, "price_quotes", rows)
    assert_rows(job.alerts.read().select("quote_id", "previous_quote_id"), [(3, 1)])


def test_a_delivery_waits_is_published_and_is_withdrawn(spark, tmp_path):
    job = DeliveryRefresh(TableStore(spark, f"{tmp_path}/store"), years=(2020, 2021))
    arrivals = [
        (
            (1, "basket", 2, "rent,home,100,110,1,1"),
            ("waiting", None, "missing_official_file"),
            0,
        ),
        ((1, "official", 1, "header"), ("published", 1.1, None), 2),
        (
            (1, "basket", 3, "rent,home,100,110,1,1"),
            ("refused", None, "repeated_item"),
            0,
        ),
    ]
    for line, status, n_compared in arrivals:
        ingest_batch(job, tmp_path, "delivery_lines", [line])
        assert_rows(
            job.status.read().select("status", "index_chain", "refusal"), [status]
        )
        assert job.comparison.read().count() == n_compared


def test_the_thirtieth_batch_reads_no_more_than_the_first_few(spark, tmp_path):
    item = {"basket_id": 1, "item": "milk", "price_2020": 1.0, "weight_2020": 1.0}
    job = LiveIndex(
        TableStore(spark, str(tmp_path)), make_df(spark, "basket_wide", [item])
    )
    for batch_id in range(30):
        moment = datetime.datetime(2024, 1, 1 + batch_id)
        quote = (batch_id, 1, "milk", 1, moment, moment, 1.0 + batch_id)
        job.apply_batch(make_df(spark, "price_quotes", [quote]), batch_id)
        assert all(
            len(log.read().inputFiles()) <= MAX_LOG_DIRS
            for log in get_output_tables(job)
        )
    assert job.index.read().first().index_live == 30
    assert job.newest_quotes.read().count() <= MAX_LOG_DIRS
    assert len(list(tmp_path.glob("newest_quotes/version-*"))) <= 2 * MAX_LOG_DIRS


def test_a_backfill_can_be_repeated_but_not_fed_other_input(
    spark, awkward_dir, sample_dir, tmp_path
):
    first = streams.stream_live_index(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_same_table(
        streams.stream_live_index(spark, awkward_dir, str(tmp_path)).toArrow(), first
    )
    with pytest.raises(FileExistsError, match="other input"):
        streams.stream_live_index(spark, sample_dir, str(tmp_path))
