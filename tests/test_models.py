"""Model-service messages: exact round trips through JSON."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from valora.operators import cashflows as CF
from valora.operators import contracts as C
from valora.operators import models as M
from valora.operators import curves as CV
from valora.plans.context import inputs
from valora.sources.tables import CURVE_SETTINGS


def test_cashflow_response_round_trip(spark):
    inp = inputs(spark, data_dir("sf0.001"))
    latest = C.latest_snapshot(C.keyed_contracts(inp.contract_lines))
    flows = CF.project_cashflows(latest, inp.mortality_bases).select("contract_no", "month", "benefit")
    responses = flows.groupBy("contract_no").agg(
        F.to_json(F.sort_array(F.collect_list(F.struct("month", "benefit")))).alias("response"))
    back = M.cashflows_from_response(responses, ["contract_no"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, flows.collect()))
    reqs = M.cashflow_request_json(C.contract_model_inputs(latest)).collect()
    assert len(reqs) == latest.count() and '"payPeriod"' in reqs[0].request


def test_curve_response_round_trip_and_shortest_array(spark):
    inputs_df = spark.createDataFrame(
        [(dt.date(2023, 5, 31), "SKSW", [0.03625, 0.03370, 0.03088, 0.02918], [2, 3, 5, 10], 4)],
        "value_date date, swap_id string, par_rates array<double>, par_maturities array<int>, n_tenors int")
    pts = CV.fit_given_alpha(inputs_df, spark.createDataFrame([], CURVE_SETTINGS), 0.391517)
    pts = pts.withColumn("alpha", F.lit(0.391517))
    resp = M.curve_response_json(pts, ["value_date", "swap_id"])
    back = M.curve_points_from_response(resp, ["value_date", "swap_id"]).select(
        "value_date", "swap_id", "month", "spot", "price")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, pts.select(*back.columns).collect()))
    # unequal arrays stop at the shorter one; text that is not a response gives nothing
    odd = spark.createDataFrame([("a", '{"alpha": 0.1, "rfr": [0.01, 0.02, 0.03], "price": [1.0, 0.99]}'),
                                 ("b", "not json")], "k string, response string")
    got = M.curve_points_from_response(odd, ["k"]).collect()
    assert [(r.k, r.month) for r in got] == [("a", 0), ("a", 1)]
