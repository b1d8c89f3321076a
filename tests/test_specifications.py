"""Tests that every query expressible in SQL matches its reference SQL and uses a scalable plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from depotkit.catalog import ENTRY_POINTS
from tests.support import LARGE_DATA_CONF, assert_meets_specification

# Matches Cartesian and nested loop joins, Python UDFs, and single-partition windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoop|EvalPython|InPandas|Window \[.*\n.*\n.*SingleP"
)


def check_plan(df):
    assert not UNSCALABLE_PLAN_PATTERN.search(
        df._jdf.queryExecution().executedPlan().toString()
    )
    return df


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, awkward, empty):
    """Run the selected cases in a thread pool, since one small query leaves most cores idle."""
    large_data_session = spark.newSession()
    for setting in LARGE_DATA_CONF.items():
        large_data_session.conf.set(*setting)
    inputs = {
        "sample": (spark, sample),
        "awkward": (large_data_session, awkward),
        "empty": (spark, empty),
    }

    def compare_with_specification(name, source):
        session, folder = inputs[source]
        result_df = check_plan(ENTRY_POINTS[name](session, folder))
        return assert_meets_specification(result_df, folder, name)

    original_init = DataFrameWriter.__init__
    cases = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(
            DataFrameWriter,
            "__init__",
            lambda self, df: original_init(self, check_plan(df)),
        )
        yield {
            case.name: pool.submit(compare_with_specification, **case.callspec.params)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "arguments", "pushed", "unread"),
    [
        (
            "delivery_lines",
            {"delivery_no": 70007},
            "EqualTo(delivery_no,70007)",
            "order_lines",
        ),
        (
            "transfer_lines",
            {"to_location": 12},
            "EqualTo(location_id,12)",
            "order_lines",
        ),
        ("latest_bin_pick", {}, "EqualTo(document_type,PT)", "bin_id"),
        ("check_register", {}, "EqualTo(payment_type,C)", "applications"),
        ("in_transit_history", {}, "IsNotNull(to_location_id)", "pallet_lines"),
        ("lane_transit_quantiles", {}, "IsNotNull(to_location_id)", "shipment_lines"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, small, capsys, name, arguments, pushed, unread
):
    ENTRY_POINTS[name](spark, small, **arguments).explain("formatted")
    scan_details = "".join(
        re.findall("(?:PushedFilters|ReadSchema): .*", capsys.readouterr().out)
    )
    assert pushed in scan_details and unread not in scan_details
