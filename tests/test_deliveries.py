"""Tables handed to others: the file report, the final customer table, the report document and the model comparison."""

import json
import os
from collections import Counter

import pytest

from segmint.plans import cleaning_jobs, model_jobs, segment_jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_final_table_extends_the_cleaned_rows_and_agrees_with_the_reports(spark, tables):
    cleaned = cleaning_jobs.clean_customers_job(spark, tables)
    final = segment_jobs.export_segmented_customers_job(spark, tables)
    assert final.columns[: len(cleaned.columns)] == cleaned.columns
    assert final.select(cleaned.columns).exceptAll(cleaned).isEmpty() and final.count() == cleaned.count()
    labels = segment_jobs.label_customers_job(spark, tables)
    assert final.select(labels.columns).exceptAll(labels).isEmpty()
    shares = {r.Cluster_Name: r.Discount_Addicted for r in segment_jobs.discount_risk_job(spark, tables).collect()}
    for r in final.groupBy("Cluster_Name").avg("Discount_Addicted").collect():
        assert r[1] == pytest.approx(shares[r.Cluster_Name], abs=0.00051)


def test_report_document_holds_all_ten_reports(spark, tables):
    document = json.loads(segment_jobs.insights_document_job(spark, tables).first().document)
    assert len(document) == 10 and all(document.values())
    expected = {tuple(r) for r in segment_jobs.revenue_contribution_job(spark, tables).collect()}
    assert {tuple(r.values()) for r in document["revenue_contribution"]} == expected


def test_model_comparison_scores_all_seven_models(spark, tables):
    rows = model_jobs.compare_models_job(spark, tables).collect()
    assert Counter(r.Model for r in rows) == {"KMeans": 1, "Hierarchical": 3, "GMM": 3}
    assert all(-1 <= r.Silhouette_Score <= 1 and r.Davies_Bouldin_Index >= 0 for r in rows)
