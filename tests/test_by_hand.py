"""Boundary tests with hand-computed results, to catch bugs that a query and its reference SQL could share."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

from benchlake.functions.settings import DEFAULTS, SCHEDULER_BY_OPTION, kernel_column
from benchlake.store.queries import (
    index_result_files,
    ingest_results,
    skipped_sweep_settings,
)
from benchlake.timings.queries import compare_revisions, score_stored_timings
from benchlake.warehouse.queries import chunk_set_completeness
from benchlake.workload import queries as reports
from tests import awkward
from tests.support import assert_same_rows, write_tables

DAY = date(2021, 11, 15)
TIMESTAMP = datetime(2024, 8, 1)


def table(columns, *rows, **defaults):
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def after(days, start=DAY):
    return start + timedelta(days=days)


def test_channel_report_uses_inclusive_date_range_and_web_outlet_from_sale(
    spark, tmp_path
):
    sales = table(
        "order_number channel sold_date outlet_sk ext_sales_price",
        *(
            (days, "store", after(days), 1, Decimal(10**power))
            for power, days in enumerate((-1, 0, 14, 15))
        ),
        (1, "web", after(-300), 7, Decimal(5)),
        item_sk=1,
        net_profit=Decimal(3),
    )
    returns = table(
        "order_number channel returned_date return_amt",
        *(
            (days, "store", after(days), Decimal(2 * 10**power))
            for power, days in enumerate((-1, 0, 14, 15))
        ),
        *((order, "web", DAY, Decimal(4)) for order in (1, 2)),
        item_sk=1,
        outlet_sk=1,
        net_loss=Decimal(1),
    )
    data_dir = write_tables(
        tmp_path, {"channel_sales": sales, "channel_returns": returns}
    )
    result = reports.channel_sales_returns(spark, data_dir)
    assert set(map(tuple, result.collect())) == {
        (0, "store", 1, 110, 220, 4),
        (1, "store", None, 110, 220, 4),
        (0, "web", 7, 0, 4, -1),
        (1, "web", None, 0, 4, -1),
        (2, None, None, 110, 224, 3),
    }


def test_discount_equal_to_threshold_is_not_excessive(spark, tmp_path):
    discounts = [
        (1, "13.00"),
        (1, "7.00"),
        (2, "13.01"),
        (2, "6.99"),
        (3, "1.00"),
        (3, "0.00"),
    ]
    order_lines = (
        (order, item, Decimal(amount)) for order, (item, amount) in enumerate(discounts)
    )
    tables = {
        "channel_sales": table(
            "order_number item_sk ext_discount_amt",
            *order_lines,
            channel="web",
            sold_date=DAY,
        ),
        "item_dim": table(
            "i_item_sk i_manufact_id", (1, 1), (2, 2), (3, None), i_item_id="P"
        ),
    }
    result = reports.excess_discount(spark, write_tables(tmp_path, tables))
    assert_same_rows(
        result, [("web", 2, 1, Decimal("13.01")), ("web", None, 1, Decimal("1.00"))]
    )


def test_inventory_ratio_bounds_are_inclusive(spark, tmp_path):
    stock_by_warehouse = {
        1: (300, 199),
        2: (300, 200),
        3: (200, 300),
        4: (200, 301),
        5: (0, 0),
    }
    inventory_rows = [
        (warehouse, after(days), quantity)
        for warehouse, (qty_before, qty_after) in stock_by_warehouse.items()
        for days, quantity in (
            (-31, 999),
            (-30, qty_before),
            (0, qty_after // 2),
            (30, qty_after - qty_after // 2),
            (31, 999),
        )
    ]
    tables = {
        "inventory": table(
            "warehouse_sk inv_date quantity_on_hand", *inventory_rows, item_sk=1
        ),
        "item_dim": table("i_item_sk i_item_id", (1, "P")),
    }
    result = reports.inventory_before_after(spark, write_tables(tmp_path, tables))
    assert_same_rows(result, [(2, "P", 300, 200, 2 / 3), (3, "P", 200, 300, 1.5)])


def test_tied_return_ratios_share_the_cutoff_rank(spark, tmp_path):
    # Item -> (units on each of its five order lines, units returned). Items 10 and 11 tie at a 10% return ratio.
    items = {item_sk: (10, 20 - item_sk) for item_sk in range(1, 10)} | {
        10: (2, 1),
        11: (6, 3),
        12: (10, 4),
    }
    order_lines = [
        (order, item, units, Decimal(units))
        for item, (units, _) in items.items()
        for order in range(5)
    ]
    order_lines += [(order, 13, 1, Decimal(1)) for order in range(4)]
    returns = [
        (item, returned, Decimal(returned))
        for item, (_, returned) in (items | {13: (1, 4)}).items()
    ]
    tables = {
        "channel_sales": table(
            "order_number item_sk quantity ext_sales_price", *order_lines, channel="web"
        ),
        "channel_returns": table(
            "item_sk return_quantity return_amt",
            *returns,
            channel="web",
            order_number=0,
        ),
    }
    result = reports.return_ratio_ranks(spark, write_tables(tmp_path, tables))
    expected = [(item, min(item, 10), min(item, 10)) for item in range(1, 12)]
    assert_same_rows(result.select("item_sk", "return_rank", "currency_rank"), expected)


def test_timing_change_of_exactly_five_percent_is_within_tolerance(spark, tmp_path):
    times = {1: "1.155", 2: "1.156", 3: "1.045", 4: "1.044", 5: "1.156", 6: "0"}
    lines = [(1, "mainline", f"{query}.out", "Time: 1.1 ms") for query in times]
    lines += [
        (2, "next", f"{query}.out", f"Time: {time} ms") for query, time in times.items()
    ]
    logs = table(
        "session_id revision file_name line",
        *lines,
        host_name="h",
        scale_gb=1,
        line_no=1,
        logged_at=TIMESTAMP,
    )
    data_dir = write_tables(tmp_path, {"timing_logs": logs})
    verdicts = ["same", "regressed", "same", "improved", "regressed", "improved"]
    assert_same_rows(
        compare_revisions(spark, data_dir).select("query_no", "verdict"),
        enumerate(verdicts, start=1),
    )
    geomean = (1.155 * 1.156**2 * 1.045 * 1.044) ** (1 / 5) / 1.1
    assert_same_rows(
        score_stored_timings(spark, data_dir), [("next", 1, 6, 5, 2, 1, geomean, 2)]
    )


def test_rejection_reason_is_first_failed_validation(spark, tmp_path):
    # The errors are synthetic. Each result has one error plus all those listed after it.
    overrides_by_reason = {
        "bad_json": {},
        "bad_value": {"kernel_queue_depth": 1.5},
        "missing_value": {"disk_device": None},
        "unknown_vm": {"vm_instance_type": "twice"},
        "unknown_disk": {"disk_size_gb": 3},
        "unknown_formula": {"settings": 77},
        "bad_scheduler": {"kernel_bfq_low_latency": 0},
        None: {},
    }
    index_data = {
        kernel_column(name): value
        for name, value in DEFAULTS.items()
        if name not in SCHEDULER_BY_OPTION
    }
    index_data |= {
        "vm_instance_type": "small",
        "disk_size_gb": 8,
        "disk_device": "d",
        "settings": 1,
        "workload_id": 1,
    }
    staging_rows = []
    for landing_id, (reason, overrides) in reversed(
        list(enumerate(overrides_by_reason.items()))
    ):
        index_data |= overrides
        staging_rows.append(
            (landing_id, json.dumps(index_data), "{" if reason == "bad_json" else "{}")
        )
    staging = table(
        "landing_id index_data run_data",
        *staging_rows,
        file_name="a-1.json",
        landed_at=TIMESTAMP,
    )
    result = ingest_results(
        spark, write_tables(tmp_path, awkward.tables(seed=7) | {"run_staging": staging})
    )
    assert dict(result.select("landing_id", "reason").collect()) == dict(
        enumerate(overrides_by_reason)
    )


def test_file_matches_latest_plan_by_name_and_earlier_gaps_count_as_skipped(
    spark, tmp_path
):
    plans = [(9, 1, TIMESTAMP, 1, 8), (2, 2, TIMESTAMP, 1, 8)]
    plans += [
        (2 + position, 3, after(20, TIMESTAMP), position, 8 * position)
        for position in (1, 2, 3, 4)
    ]
    plans = table(
        "plan_id sweep_id planned_at position kernel_queue_depth", *plans, host_id=1
    )
    files = [
        (1, "a-1.json", -1),
        (2, "a-1.json", 19),
        (3, "a-1.json", 20),
        (4, "a-3.json", 99),
        (5, "a-02.json", 99),
    ]
    files = [(file_id, name, after(days, TIMESTAMP)) for file_id, name, days in files]
    tables = {
        "planned_runs": [
            plan | {"result_file": f"a-{plan['position']}.json"} for plan in plans
        ],
        "result_files": table("file_id file_name landed_at", *files, play="sweep"),
    }
    data_dir = write_tables(tmp_path, tables)
    matches_df = index_result_files(spark, data_dir).select("file_id", "plan_id")
    assert dict(matches_df.collect()) == {1: None, 2: 9, 3: 3, 4: 5, 5: None}
    skipped_df = skipped_sweep_settings(spark, data_dir).select(
        "value", "attempted", "skipped", "skipping_hosts"
    )
    assert_same_rows(skipped_df, [("8", 2, 0, 0), ("16", 1, 1, 1), ("24", 1, 0, 0)])


def test_table_without_chunks_is_incomplete(spark, tmp_path):
    file_names = (
        "customer_1_2.dat",
        "customer_2_2.dat",
        "store_sales_1_3.dat",
        "customer_address.dat",
    )
    data_dir = write_tables(
        tmp_path,
        {"dat_lines": table("file_name", *zip(file_names), line_no=1, raw=b"")},
    )
    expected = [
        ("customer", 2, 0, True),
        ("store_sales", 1, 2, False),
        ("customer_address", 0, None, False),
        ("store_returns", 0, None, False),
    ]
    result = chunk_set_completeness(spark, data_dir)
    assert_same_rows(
        result.select("table_name", "files", "missing", "complete"), expected
    )
