"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is one self-contained query over the tables registered as
views under their own names (marketing_customers, scoring_uploads,
engineered_records, model_scaler, model_centroids, segment_catalog,
score_requests). The test suite runs them with DuckDB and compares their rows
with the Spark jobs'. They are definitions for checking, not an execution
path: the jobs never run them.

Shared pieces (date parsing, cleaning, features, labelling) are written once
below and composed into the per-query constants.
"""

from __future__ import annotations

from segmint.schema import (
    CAMPAIGN_COLUMNS,
    CAPPED_COLUMNS,
    CHANNEL_COLUMNS,
    CLEAN_COLUMNS,
    EDUCATION_GROUPS,
    MARITAL_GROUPS,
    MODEL_FEATURES,
    SPEND_COLUMNS,
)


def _nan_null(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


def _finite0(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR isnan({x}::DOUBLE) OR isinf({x}::DOUBLE) THEN 0.0 ELSE {x}::DOUBLE END"


def _rnd(x: str, d: int) -> str:
    scale = float(10**d)
    return f"(round_even(({x})::DOUBLE * {scale}, 0) / {scale})"


def _parse_ts(x: str) -> str:
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
        f"THEN try_strptime(CASE WHEN length({t}) = 10 THEN {t} || ' 00:00:00' ELSE {t} END, '%Y-%m-%d %H:%M:%S') END"
    )


def _tenure(ts: str) -> str:
    return f"floor(date_diff('second', {ts}, TIMESTAMP '2026-01-17 00:00:00') / 86400.0)::BIGINT"


def _sum0(cols: list[str]) -> str:
    return " + ".join(f"coalesce({c}, 0)" for c in cols)


def _case_map(col: str, mapping: dict[str, str], default: str) -> str:
    whens = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {whens} ELSE '{default}' END"


_DOUBLE_RAW = ["Income", *SPEND_COLUMNS]
_CLEAN_SELECT = ", ".join(CLEAN_COLUMNS)

# --- cleaning -----------------------------------------------------------------------------
_CLEAN_CTES = f"""
parsed AS (
  SELECT * REPLACE ({_parse_ts('Dt_Customer')} AS Dt_Customer,
                    {', '.join(f'{_nan_null(c)} AS {c}' for c in _DOUBLE_RAW)})
  FROM marketing_customers
),
kept AS (SELECT * FROM parsed WHERE ID IS DISTINCT FROM 0),
income_median AS (
  SELECT quantile_cont(Income, 0.5) AS m FROM kept WHERE Income IS NOT NULL AND Income <> 0
),
imputed AS (
  SELECT * REPLACE (
    CASE WHEN Income IS NULL OR Income = 0 THEN (SELECT m FROM income_median) ELSE Income END AS Income)
  FROM (SELECT {_CLEAN_SELECT} FROM kept)
),
deduped AS (SELECT DISTINCT * FROM imputed),
fences AS (
  SELECT {', '.join(f'quantile_cont({c}::DOUBLE, 0.25) AS q1_{c}, quantile_cont({c}::DOUBLE, 0.75) AS q3_{c}' for c in CAPPED_COLUMNS)}
  FROM deduped
),
cleaned AS (
  SELECT {_CLEAN_SELECT} FROM (SELECT * REPLACE ({', '.join(
      f"CASE WHEN {c} IS NULL THEN NULL "
      f"WHEN {c} < q1_{c} - 1.5 * (q3_{c} - q1_{c}) THEN q1_{c} - 1.5 * (q3_{c} - q1_{c}) "
      f"WHEN {c} > q3_{c} + 1.5 * (q3_{c} - q1_{c}) THEN q3_{c} + 1.5 * (q3_{c} - q1_{c}) "
      f"ELSE {c}::DOUBLE END AS {c}" for c in CAPPED_COLUMNS)})
  FROM deduped, fences)
)"""


def _feature_exprs(frequency_as_bigint: bool = False) -> str:
    purchases = f"({_sum0(CHANNEL_COLUMNS)})"
    spend = f"({_sum0(SPEND_COLUMNS)})::DOUBLE"
    campaigns = f"({_sum0(CAMPAIGN_COLUMNS)})"
    freq = f"{purchases}::BIGINT" if frequency_as_bigint else purchases
    variety = " + ".join(f"(CASE WHEN {c} > 0 THEN 1 ELSE 0 END)" for c in SPEND_COLUMNS)
    return f"""
    ID, Income::DOUBLE AS Income,
    CASE WHEN Year_Birth IS NULL THEN NULL ELSE least(greatest(2026 - Year_Birth, 10), 100) END::BIGINT AS Age,
    (Kidhome + Teenhome)::BIGINT AS Total_Children,
    (CASE WHEN Kidhome + Teenhome > 0 THEN 1 ELSE 0 END)::INTEGER AS Has_Children,
    {spend} AS Total_Spend,
    {purchases} AS Total_Purchases,
    {_tenure('Dt_Customer')} AS Customer_Tenure,
    {campaigns}::BIGINT AS Total_Campaign_Accepted,
    (CASE WHEN {campaigns} > 0 THEN 1 ELSE 0 END)::INTEGER AS Promo_Responsive,
    Recency::BIGINT AS Recency_RFM,
    {freq} AS Frequency_RFM,
    {spend} AS Monetary_RFM,
    NumWebPurchases / ({purchases} + 1)::DOUBLE AS Web_Purchase_Ratio,
    NumStorePurchases / ({purchases} + 1)::DOUBLE AS Store_Purchase_Ratio,
    NumCatalogPurchases / ({purchases} + 1)::DOUBLE AS Catalog_Purchase_Ratio,
    {spend} / ({purchases} + 1)::DOUBLE AS Avg_Spend_Per_Purchase,
    NumDealsPurchases / ({purchases} + 1)::DOUBLE AS Deal_Dependency,
    ({variety})::BIGINT AS Product_Variety"""


_FEATURED_CTE = f"""
featured AS (
  SELECT {_feature_exprs()},
    {_case_map('Marital_Status', MARITAL_GROUPS, 'Single')} AS Marital_Group,
    {_case_map('Education', EDUCATION_GROUPS, 'Basic')} AS Education_Group
  FROM cleaned
)"""


def _scaled(f: str, source: str) -> str:
    return (
        f"(({source}) - (SELECT Center FROM model_scaler WHERE Feature = '{f}')) "
        f"/ (SELECT Scale FROM model_scaler WHERE Feature = '{f}')"
    )


def _nearest_cte(name: str, rows: str, key: str, feature_source) -> str:
    """Nearest centroid per row of `rows` (unique `key`), ties to the lowest Cluster."""
    d2 = " + ".join(f"pow({_scaled(f, feature_source(f))} - c.{f}, 2)" for f in MODEL_FEATURES)
    return f"""
{name} AS (
  SELECT {key} AS k, Cluster FROM (
    SELECT r.{key}, c.Cluster,
           row_number() OVER (PARTITION BY r.{key} ORDER BY {d2}, c.Cluster) AS rn
    FROM {rows} r, model_centroids c
  ) WHERE rn = 1
)"""


_LABELLED_CTES = f"""{_CLEAN_CTES},{_FEATURED_CTE},
numbered AS (SELECT row_number() OVER () AS __rid, * FROM featured),
{_nearest_cte('nearest', 'numbered', '__rid', lambda f: _finite0('r.' + f))},
labelled AS (
  SELECT n.* EXCLUDE (__rid), nearest.Cluster::INTEGER AS Cluster,
         coalesce(s.Cluster_Name, 'Unknown') AS Cluster_Name,
         n.__rid AS __rid
  FROM numbered n JOIN nearest ON n.__rid = nearest.k
  LEFT JOIN segment_catalog s ON s.Cluster = nearest.Cluster
)"""

PARSED_ENROLMENT_DATES_SQL = f"""
SELECT ID, Dt_Customer AS Dt_Customer_Text, {_parse_ts('Dt_Customer')} AS Dt_Customer
FROM marketing_customers"""

ROWS_WITHOUT_LOST_IDS_SQL = "SELECT * FROM marketing_customers WHERE ID IS DISTINCT FROM 0"

MEDIAN_IMPUTED_INCOME_SQL = """
WITH m AS (
  SELECT quantile_cont(Income, 0.5) AS m FROM marketing_customers
  WHERE Income IS NOT NULL AND NOT isnan(Income) AND Income <> 0
)
SELECT ID, Income AS Income_Raw,
       CASE WHEN Income IS NULL OR isnan(Income) OR Income = 0 THEN (SELECT m FROM m) ELSE Income END AS Income
FROM marketing_customers"""

DISTINCT_CUSTOMER_ROWS_SQL = "SELECT DISTINCT * FROM marketing_customers"

IQR_CAPPED_COLUMNS_SQL = f"""
WITH raw AS (
  SELECT ID, {', '.join(f'{_nan_null(c + "::DOUBLE")} AS {c}' for c in CAPPED_COLUMNS)} FROM marketing_customers
),
fences AS (
  SELECT {', '.join(f'quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}' for c in CAPPED_COLUMNS)}
  FROM raw
)
SELECT ID, {', '.join(
    f"CASE WHEN {c} IS NULL THEN NULL "
    f"WHEN {c} < q1_{c} - 1.5 * (q3_{c} - q1_{c}) THEN q1_{c} - 1.5 * (q3_{c} - q1_{c}) "
    f"WHEN {c} > q3_{c} + 1.5 * (q3_{c} - q1_{c}) THEN q3_{c} + 1.5 * (q3_{c} - q1_{c}) "
    f"ELSE {c} END AS {c}" for c in CAPPED_COLUMNS)}
FROM raw, fences"""

CLEANED_CUSTOMERS_SQL = f"WITH {_CLEAN_CTES}\nSELECT * FROM cleaned"

FEATURED_CUSTOMERS_SQL = f"WITH {_CLEAN_CTES},{_FEATURED_CTE}\nSELECT * FROM featured"

FEATURE_VECTORS_SQL = f"""WITH {_CLEAN_CTES},{_FEATURED_CTE}
SELECT ID, [{', '.join(_finite0(f) for f in MODEL_FEATURES)}] AS features FROM featured"""

_RAW_FEATURES_FROM = f"""
raw_features AS (
  SELECT {_feature_exprs(frequency_as_bigint=True)},
    {_case_map('Marital_Status', MARITAL_GROUPS, 'Single')} AS Marital_Group,
    {_case_map('Education', EDUCATION_GROUPS, 'Basic')} AS Education_Group,
    Year_Birth, Kidhome, Teenhome, Dt_Text
  FROM (SELECT * REPLACE ({_parse_ts('Dt_Customer')} AS Dt_Customer,
                          {', '.join(f'{_nan_null(c)} AS {c}' for c in _DOUBLE_RAW)}),
               Dt_Customer AS Dt_Text
        FROM marketing_customers)
)"""

RAW_ROW_FEATURES_SQL = f"WITH {_RAW_FEATURES_FROM}\nSELECT * FROM raw_features"

MARITAL_GROUPS_SQL = f"""
SELECT ID, Marital_Status, {_case_map('Marital_Status', MARITAL_GROUPS, 'Single')} AS Marital_Group
FROM marketing_customers"""

EDUCATION_GROUPS_SQL = f"""
SELECT ID, Education, {_case_map('Education', EDUCATION_GROUPS, 'Basic')} AS Education_Group
FROM marketing_customers"""

_UPLOAD_FEATURES = f"""
upload_features AS (
  SELECT row_id,
    {_feature_exprs(frequency_as_bigint=True).replace('ID, Income::DOUBLE AS Income', 'Income::DOUBLE AS Income')}
  FROM (SELECT * REPLACE ({_parse_ts('Dt_Customer')} AS Dt_Customer,
                          {', '.join(f'{_nan_null(c)} AS {c}' for c in _DOUBLE_RAW)})
        FROM scoring_uploads)
)"""

UPLOAD_SCORING_FEATURES_SQL = f"""WITH {_UPLOAD_FEATURES}
SELECT row_id, {', '.join(MODEL_FEATURES)} FROM upload_features"""

LABELLED_CUSTOMERS_SQL = f"WITH {_LABELLED_CTES}\nSELECT * EXCLUDE (__rid) FROM labelled"


def _report(select: str, group: str = "Cluster_Name") -> str:
    return f"WITH {_LABELLED_CTES}\nSELECT {select} FROM labelled GROUP BY {group}"


CLUSTER_SHARE_SQL = f"""WITH {_LABELLED_CTES}
SELECT Cluster, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM labelled GROUP BY Cluster"""

CLUSTER_PROFILE_MEANS_SQL = _report(
    "Cluster, " + ", ".join(f"{_rnd(f'avg({f})', 2)} AS {f}" for f in MODEL_FEATURES), "Cluster"
)

REVENUE_CONTRIBUTION_SQL = f"""WITH {_LABELLED_CTES},
g AS (SELECT Cluster_Name, count(ID) AS Customers, sum(Total_Spend) AS Total_Revenue FROM labelled GROUP BY Cluster_Name)
SELECT Cluster_Name, Customers, Total_Revenue,
       {_rnd('100.0 * Customers / sum(Customers) OVER ()', 2)} AS Customer_Pct,
       {_rnd('100.0 * Total_Revenue / sum(Total_Revenue) OVER ()', 2)} AS Revenue_Pct
FROM g"""

RFM_SUMMARY_SQL = _report(
    "Cluster_Name, " + ", ".join(f"{_rnd(f'avg({c})', 2)} AS {c}" for c in ["Recency_RFM", "Frequency_RFM", "Monetary_RFM"])
)

PROMO_ROI_SQL = _report(
    f"Cluster_Name, {_rnd('avg(Promo_Responsive)', 3)} AS Promo_Response_Rate, "
    f"{_rnd('avg(Total_Spend)', 3)} AS Avg_Spend, {_rnd('avg(Deal_Dependency)', 3)} AS Avg_Deal_Dependency"
)

CHANNEL_STRATEGY_SQL = _report(
    f"Cluster_Name, {_rnd('avg(Web_Purchase_Ratio)', 3)} AS Web_Purchase_Ratio, "
    f"{_rnd('avg(Store_Purchase_Ratio)', 3)} AS Store_Purchase_Ratio"
)

DISCOUNT_RISK_SQL = f"""WITH {_LABELLED_CTES},
m AS (SELECT quantile_cont(Avg_Spend_Per_Purchase, 0.5) AS m FROM labelled)
SELECT Cluster_Name,
       {_rnd('avg(CASE WHEN Deal_Dependency > 0.5 AND Avg_Spend_Per_Purchase < (SELECT m FROM m) THEN 1 ELSE 0 END)', 3)} AS Discount_Addicted
FROM labelled GROUP BY Cluster_Name"""

CLV_SUMMARY_SQL = _report(
    f"Cluster_Name, {_rnd('avg(Avg_Spend_Per_Purchase * Frequency_RFM * Customer_Tenure)', 0)} AS CLV_Proxy"
)

CLUSTER_SUMMARY_SQL = f"""WITH {_LABELLED_CTES}
SELECT Cluster, Cluster_Name, count(ID) AS Customers,
  avg(Income) AS Avg_Income, avg(Total_Spend) AS Avg_Total_Spend, avg(Frequency_RFM) AS Avg_Frequency,
  avg(Recency_RFM) AS Avg_Recency, avg(Deal_Dependency) AS Avg_Deal_Dependency,
  avg(Product_Variety) AS Avg_Product_Variety, avg(Promo_Responsive) AS Promo_Response_Rate,
  avg(Web_Purchase_Ratio) AS Avg_Web_Ratio, avg(Store_Purchase_Ratio) AS Avg_Store_Ratio,
  {_rnd('100.0 * count(ID) / sum(count(*)) OVER ()', 2)} AS Customer_Pct
FROM labelled GROUP BY Cluster, Cluster_Name"""


def _distribution(col: str, values: list[str], names: list[str]) -> str:
    cells = ", ".join(
        f"coalesce({_rnd(f'count(*) FILTER (WHERE {col} = {chr(39)}{v}{chr(39)}) / count({col})', 3)}, 0.0) AS {n}"
        for v, n in zip(values, names)
    )
    return _report(f"Cluster_Name, {cells}")


MARITAL_DISTRIBUTION_SQL = _distribution(
    "Marital_Group", ["Single", "Couple", "Previously Married"], ["Single", "Couple", "Previously_Married"]
)
EDUCATION_DISTRIBUTION_SQL = _distribution(
    "Education_Group", ["Basic", "Graduate", "Postgraduate"], ["Basic", "Graduate", "Postgraduate"]
)

CLUSTER_COUNTS_SQL = _report("Cluster_Name, count(*) AS Customers")

NORMALIZED_PROFILE_SQL = f"""WITH {_LABELLED_CTES},
m AS (SELECT Cluster_Name, {', '.join(f'avg({f}) AS {f}' for f in MODEL_FEATURES)} FROM labelled GROUP BY Cluster_Name)
SELECT Cluster_Name, {', '.join(
    f"({f} - avg({f}) OVER ()) / nullif(stddev_samp({f}) OVER (), 0) AS {f}" for f in MODEL_FEATURES)}
FROM m"""

PERSONA_TABLE_SQL = """
SELECT Cluster, coalesce(Persona, '') AS Persona, coalesce(Key_Traits, '') AS Key_Traits,
       coalesce(Business_Action, '') AS Business_Action
FROM segment_catalog"""


def _finite(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}::DOUBLE) AND NOT isinf({x}::DOUBLE))"


ENGINEERED_PREDICTIONS_SQL = f"""WITH
valid AS (SELECT * FROM engineered_records WHERE {' AND '.join(_finite(f) for f in MODEL_FEATURES)}),
{_nearest_cte('nearest', 'valid', 'record_id', lambda f: 'r.' + f + '::DOUBLE')}
SELECT e.*, nearest.Cluster::INTEGER AS predicted_cluster, s.Cluster_Name AS predicted_cluster_name
FROM engineered_records e
LEFT JOIN nearest ON nearest.k = e.record_id
LEFT JOIN segment_catalog s ON s.Cluster = nearest.Cluster"""

UPLOAD_PREDICTIONS_SQL = f"""WITH {_UPLOAD_FEATURES},
valid AS (SELECT * FROM upload_features WHERE {' AND '.join(_finite(f) for f in MODEL_FEATURES)}),
{_nearest_cte('nearest', 'valid', 'row_id', lambda f: 'r.' + f + '::DOUBLE')}
SELECT u.*, nearest.Cluster::INTEGER AS predicted_cluster, s.Cluster_Name AS predicted_cluster_name
FROM scoring_uploads u
LEFT JOIN nearest ON nearest.k = u.row_id
LEFT JOIN segment_catalog s ON s.Cluster = nearest.Cluster"""


def _errors(rules: dict[str, str]) -> str:
    parts = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN NULL ELSE '{name}' END" for name, cond in sorted(rules.items()))
    return f"list_filter([{parts}], lambda x: x IS NOT NULL)"


def _nonneg(c: str) -> str:
    return f"({_finite(c)} AND {c} >= 0)"


_ENGINEERED_RULES = {f: _nonneg(f) for f in MODEL_FEATURES}
_ENGINEERED_RULES["Age"] = f"({_nonneg('Age')} AND Age <= 120)"
_ENGINEERED_RULES["Web_Purchase_Ratio"] = f"({_nonneg('Web_Purchase_Ratio')} AND Web_Purchase_Ratio <= 1)"
_ENGINEERED_RULES["Store_Purchase_Ratio"] = f"({_nonneg('Store_Purchase_Ratio')} AND Store_Purchase_Ratio <= 1)"
_ENGINEERED_RULES["Promo_Responsive"] = f"({_nonneg('Promo_Responsive')} AND Promo_Responsive <= 1)"

ENGINEERED_VALIDATION_SQL = f"""
SELECT record_id, len(errs) = 0 AS valid, errs AS errors
FROM (SELECT record_id, {_errors(_ENGINEERED_RULES)} AS errs FROM engineered_records)"""

_RAW_RULES = {c: f"({c} IS NOT NULL AND NOT isnan({c}) AND {c} >= 0)" for c in _DOUBLE_RAW}
_RAW_RULES["Year_Birth"] = "(Year_Birth BETWEEN 1900 AND 2026)"
for _c in ["Kidhome", "Teenhome", "Recency", "NumWebPurchases", "NumCatalogPurchases", "NumStorePurchases",
           "NumDealsPurchases", "NumWebVisitsMonth"]:
    _RAW_RULES[_c] = f"({_c} >= 0)"
for _c in CAMPAIGN_COLUMNS:
    _RAW_RULES[_c] = f"({_c} IN (0, 1))"
_RAW_RULES["Dt_Customer"] = (
    "(regexp_full_match(Dt_Customer, '\\d{4}-\\d{2}-\\d{2}( 00:00:00)?') "
    "AND try_strptime(substr(Dt_Customer, 1, 10), '%Y-%m-%d') IS NOT NULL)"
)

RAW_VALIDATION_SQL = f"""
SELECT row_id, len(errs) = 0 AS valid, errs AS errors
FROM (SELECT row_id, {_errors(_RAW_RULES)} AS errs FROM scoring_uploads)"""

_LABELLED_POINTS = f"""{_LABELLED_CTES},
points AS (
  SELECT __rid, ID, Cluster, {', '.join(f'{_scaled(f, _finite0(f))} AS {f}' for f in MODEL_FEATURES)}
  FROM labelled
)"""

_CENTRES = f"""
centres AS (
  SELECT Cluster, count(*) AS n, {', '.join(f'avg({f}) AS {f}' for f in MODEL_FEATURES)} FROM points GROUP BY Cluster
),
spread AS (
  SELECT p.Cluster, avg(sqrt({' + '.join(f'pow(p.{f} - c.{f}, 2)' for f in MODEL_FEATURES)})) AS s,
         sum({' + '.join(f'pow(p.{f} - c.{f}, 2)' for f in MODEL_FEATURES)}) AS wss
  FROM points p JOIN centres c USING (Cluster) GROUP BY p.Cluster
)"""

DAVIES_BOULDIN_SQL = f"""WITH {_LABELLED_POINTS},{_CENTRES},
pairs AS (
  SELECT a.Cluster AS i,
         max(CASE WHEN sqrt({' + '.join(f'pow(a.{f} - b.{f}, 2)' for f in MODEL_FEATURES)}) = 0 THEN 0
             ELSE (sa.s + sb.s) / sqrt({' + '.join(f'pow(a.{f} - b.{f}, 2)' for f in MODEL_FEATURES)}) END) AS r
  FROM centres a JOIN centres b ON a.Cluster <> b.Cluster
  JOIN spread sa ON sa.Cluster = a.Cluster JOIN spread sb ON sb.Cluster = b.Cluster
  GROUP BY a.Cluster
)
SELECT avg(r) AS Davies_Bouldin_Index FROM pairs"""

CALINSKI_HARABASZ_SQL = f"""WITH {_LABELLED_POINTS},{_CENTRES},
overall AS (SELECT {', '.join(f'avg({f}) AS {f}' for f in MODEL_FEATURES)}, count(*) AS n FROM points),
b AS (SELECT sum(c.n * ({' + '.join(f'pow(c.{f} - o.{f}, 2)' for f in MODEL_FEATURES)})) AS b FROM centres c, overall o),
w AS (SELECT sum(wss) AS w FROM spread),
k AS (SELECT count(*) AS k FROM centres)
SELECT CASE WHEN w = 0 THEN 1.0 ELSE (b / (k - 1)) / (w / ((SELECT n FROM overall) - k)) END AS Calinski_Harabasz_Index
FROM b, w, k"""

_SILHOUETTE_CTES = f"""{_LABELLED_POINTS},
sizes AS (SELECT Cluster, count(*) AS n FROM points GROUP BY Cluster),
sums AS (
  SELECT p.__rid, q.Cluster AS other,
         sum(sqrt({' + '.join(f'pow(p.{f} - q.{f}, 2)' for f in MODEL_FEATURES)})) AS dsum
  FROM points p, points q GROUP BY p.__rid, q.Cluster
),
ab AS (
  SELECT p.__rid, p.ID, p.Cluster, s.n AS n_own,
         max(CASE WHEN x.other = p.Cluster THEN x.dsum / nullif(s.n - 1, 0) END) AS a,
         min(CASE WHEN x.other <> p.Cluster THEN x.dsum / so.n END) AS b
  FROM points p JOIN sums x ON x.__rid = p.__rid
  JOIN sizes s ON s.Cluster = p.Cluster JOIN sizes so ON so.Cluster = x.other
  GROUP BY p.__rid, p.ID, p.Cluster, s.n
),
sil AS (
  SELECT ID, Cluster,
         CASE WHEN n_own <= 1 THEN 0.0 WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS silhouette
  FROM ab
)"""

SILHOUETTE_SAMPLES_SQL = f"WITH {_SILHOUETTE_CTES}\nSELECT ID, Cluster, silhouette FROM sil"

SILHOUETTE_QUALITY_SQL = f"""WITH {_SILHOUETTE_CTES}
SELECT avg(silhouette) AS silhouette_mean, min(silhouette) AS silhouette_min,
       100.0 * avg(CASE WHEN silhouette < 0 THEN 1.0 ELSE 0.0 END) AS negative_silhouette_pct
FROM sil"""

TRAINING_CLEANED_UPLOAD_PREDICTIONS_SQL = f"""WITH {_CLEAN_CTES},
uploads AS (
  SELECT row_id, Year_Birth, Kidhome, Teenhome, Recency, NumDealsPurchases, NumStorePurchases,
         AcceptedCmp1, AcceptedCmp2, AcceptedCmp3, AcceptedCmp4, AcceptedCmp5, Response,
         {_parse_ts('Dt_Customer')} AS Dt_Customer,
         {', '.join(
             f"CASE WHEN x_{c} IS NULL THEN NULL "
             f"WHEN x_{c} < q1_{c} - 1.5 * (q3_{c} - q1_{c}) THEN q1_{c} - 1.5 * (q3_{c} - q1_{c}) "
             f"WHEN x_{c} > q3_{c} + 1.5 * (q3_{c} - q1_{c}) THEN q3_{c} + 1.5 * (q3_{c} - q1_{c}) "
             f"ELSE x_{c} END AS {c}" for c in CAPPED_COLUMNS)}
  FROM (
    SELECT u.*, {', '.join(f'{_nan_null(c + "::DOUBLE")} AS x_{c}' for c in CAPPED_COLUMNS if c != 'Income')},
           CASE WHEN Income IS NULL OR isnan(Income) OR Income = 0 THEN (SELECT m FROM income_median) ELSE Income END AS x_Income
    FROM scoring_uploads u
  ), fences
),
upload_features AS (
  SELECT row_id, {_feature_exprs().replace('ID, Income::DOUBLE AS Income', 'Income::DOUBLE AS Income')} FROM uploads
),
{_nearest_cte('nearest', 'upload_features', 'row_id', lambda f: _finite0('r.' + f))}
SELECT nearest.k AS row_id, nearest.Cluster::INTEGER AS predicted_cluster, s.Cluster_Name AS predicted_cluster_name
FROM nearest LEFT JOIN segment_catalog s ON s.Cluster = nearest.Cluster"""
