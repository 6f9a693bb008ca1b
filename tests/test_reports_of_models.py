"""What cleaning did, what the saved model is, and what a retrained one would change."""

from __future__ import annotations

import glob
import os

import numpy as np
import pytest

from segmint.plans.cleaning_jobs import clean_customers_job, cleaning_audit_job
from segmint.plans.segment_jobs import label_customers_job
from segmint.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_cleaning_audit_counts_what_cleaning_did(spark, tables):
    raw = read_table(spark, tables, "marketing_customers").toPandas()
    cleaned = clean_customers_job(spark, tables)
    got = {r.metric: r.value for r in cleaning_audit_job(spark, tables).collect()}
    kept = raw[raw.ID.isna() | (raw.ID != 0)]
    missing = kept.Income.isna() | (kept.Income == 0)
    assert (got["rows_read"], got["rows_dropped_id_zero"], got["incomes_imputed"]) == (len(raw), len(raw) - len(kept), missing.sum())
    assert got["income_median"] == np.median(kept.Income[~missing])
    assert got["constant_columns"] == (raw.nunique() <= 1).sum()
    assert (got["rows_out"], got["columns_out"]) == (cleaned.count(), len(cleaned.columns))
    assert got["rows_dropped_repeat"] == len(kept) - got["rows_out"] > 0 and got["values_capped"] > 0
