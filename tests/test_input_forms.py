"""Dates, JSON bodies, CSV cells and report totals at the edge of what is valid."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from segmint.functions.dates import is_iso_request_date, parse_iso_timestamp
from segmint.operators.reports import revenue_contribution
from segmint.plans import segment_jobs
from segmint.sources.csv_files import read_csv


def test_dates_must_name_a_real_time(spark):
    texts = ["2019-01-10", "2019-01-10 12:30:59", "2019-01-10 12:30:60", "2019-02-30", "10-01-2019", "2019-01-10\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_iso_timestamp("t").isNotNull().alias("parsed"), is_iso_request_date("t").alias("request")).collect()
    assert [r.parsed for r in rows] == [True, True, False, False, False, True, False]
    assert [r.request for r in rows] == [True, False, False, False, False, False, False]


def test_csv_cells_keep_quotes_and_line_breaks(spark, tmp_path):
    (tmp_path / "in.csv").write_text('name,n\n"say ""hi""\nthere",3\nplain,x\n')
    rows = read_csv(spark, str(tmp_path), {"name": "string", "n": "bigint"}).collect()
    assert {tuple(r) for r in rows} == {('say "hi"\nthere', 3), ("plain", None)}


def test_revenue_shares_of_a_zero_total_are_null(spark):
    df = spark.createDataFrame([(1, "A", 0.0), (2, "B", 0.0)], "ID long, Cluster_Name string, Total_Spend double")
    assert {(r.Customer_Pct, r.Revenue_Pct) for r in revenue_contribution(df).collect()} == {(50.0, None)}


def test_two_reports_can_be_built_first_and_joined_later(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    counts = segment_jobs.cluster_counts_job(spark, tables)
    rfm = segment_jobs.rfm_summary_job(spark, tables)
    assert counts.join(rfm, "Cluster_Name").agg(F.count("*")).first()[0] == rfm.count() > 0
