"""Column vocabulary of the customer-marketing data model.

Every operator takes column names as parameters; these lists are the defaults.
Names keep the mixed case of the customer export.
"""

from __future__ import annotations

import datetime as dt

# The six product-line spend columns.
SPEND_COLUMNS = [
    "MntWines",
    "MntFruits",
    "MntMeatProducts",
    "MntFishProducts",
    "MntSweetProducts",
    "MntGoldProds",
]

# Purchases by channel; discount purchases are deliberately not a channel.
CHANNEL_COLUMNS = ["NumWebPurchases", "NumCatalogPurchases", "NumStorePurchases"]

# Acceptance flags of the five campaigns and the last response.
CAMPAIGN_COLUMNS = [
    "AcceptedCmp1",
    "AcceptedCmp2",
    "AcceptedCmp3",
    "AcceptedCmp4",
    "AcceptedCmp5",
    "Response",
]

# Columns clipped to interquartile fences during training cleaning.
CAPPED_COLUMNS = [
    "Income",
    *SPEND_COLUMNS,
    "NumWebPurchases",
    "NumCatalogPurchases",
    "NumWebVisitsMonth",
]

# The 13 model features, in model order.
MODEL_FEATURES = [
    "Income",
    "Age",
    "Total_Children",
    "Recency_RFM",
    "Frequency_RFM",
    "Monetary_RFM",
    "Avg_Spend_Per_Purchase",
    "Customer_Tenure",
    "Web_Purchase_Ratio",
    "Store_Purchase_Ratio",
    "Promo_Responsive",
    "Deal_Dependency",
    "Product_Variety",
]

# The columns a cleaned training row keeps, in order.
CLEAN_COLUMNS = [
    "ID",
    "Year_Birth",
    "Education",
    "Marital_Status",
    "Income",
    "Kidhome",
    "Teenhome",
    "Dt_Customer",
    "Recency",
    *SPEND_COLUMNS,
    "NumDealsPurchases",
    "NumWebPurchases",
    "NumCatalogPurchases",
    "NumStorePurchases",
    "NumWebVisitsMonth",
    *CAMPAIGN_COLUMNS,
]

# Fields of one raw scoring record and their Spark types.
RAW_FIELD_TYPES = {
    "Income": "double",
    "Year_Birth": "bigint",
    "Kidhome": "bigint",
    "Teenhome": "bigint",
    "Recency": "bigint",
    "Dt_Customer": "string",
    "MntWines": "double",
    "MntFruits": "double",
    "MntMeatProducts": "double",
    "MntFishProducts": "double",
    "MntSweetProducts": "double",
    "MntGoldProds": "double",
    "NumWebPurchases": "bigint",
    "NumCatalogPurchases": "bigint",
    "NumStorePurchases": "bigint",
    "NumDealsPurchases": "bigint",
    "NumWebVisitsMonth": "bigint",
    "AcceptedCmp1": "int",
    "AcceptedCmp2": "int",
    "AcceptedCmp3": "int",
    "AcceptedCmp4": "int",
    "AcceptedCmp5": "int",
    "Response": "int",
}
RAW_FIELDS = list(RAW_FIELD_TYPES)

# Fields of one engineered scoring record and their Spark types.
ENGINEERED_FIELD_TYPES = {
    "Income": "double",
    "Age": "bigint",
    "Total_Children": "bigint",
    "Recency_RFM": "bigint",
    "Frequency_RFM": "bigint",
    "Monetary_RFM": "double",
    "Avg_Spend_Per_Purchase": "double",
    "Customer_Tenure": "bigint",
    "Web_Purchase_Ratio": "double",
    "Store_Purchase_Ratio": "double",
    "Promo_Responsive": "int",
    "Deal_Dependency": "double",
    "Product_Variety": "bigint",
}

# Marital status recoding; anything else, and null, is Single.
MARITAL_GROUPS = {
    "Single": "Single",
    "Alone": "Single",
    "YOLO": "Single",
    "Absurd": "Single",
    "Married": "Couple",
    "Together": "Couple",
    "Divorced": "Previously Married",
    "Widow": "Previously Married",
}
MARITAL_DEFAULT = "Single"
MARITAL_ORDER = ["Single", "Couple", "Previously Married"]

# Education recoding; anything else, and null, is Basic.
EDUCATION_GROUPS = {
    "Basic": "Basic",
    "2n Cycle": "Basic",
    "Graduation": "Graduate",
    "Master": "Postgraduate",
    "PhD": "Postgraduate",
}
EDUCATION_DEFAULT = "Basic"
EDUCATION_ORDER = ["Basic", "Graduate", "Postgraduate"]

# Age is clipped to this range after subtracting the birth year.
AGE_RANGE = (10, 100)

# The reference date of the segment model: ages and tenures are measured from it.
DEFAULT_AS_OF = dt.datetime(2026, 1, 17)

# Model defaults: four segments, robust scaling, ten seeded restarts.
DEFAULT_K = 4
DEFAULT_SCALER = "RobustScaler"
DEFAULT_N_INIT = 10
DEFAULT_SEED = 42
