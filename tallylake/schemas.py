"""Schemas for the feeds, input tables and gold tables.

Column names are French: achat is a purchase, nom a name, pays a country, montant an amount,
produit a product and date_inscription the sign-up date.
"""

CLIENTS = "clients"
ACHATS = "achats"

CLIENT_COLUMNS = ("id_client", "nom", "email", "date_inscription", "pays")
ACHAT_COLUMNS = ("id_achat", "id_client", "date_achat", "montant", "produit")
FEED_COLUMNS = {CLIENTS: CLIENT_COLUMNS, ACHATS: ACHAT_COLUMNS}

SILVER_SCHEMAS = {
    CLIENTS: (
        "id_client bigint, nom string, email string, date_inscription timestamp_ntz, pays string"
    ),
    ACHATS: (
        "id_achat bigint, id_client bigint, date_achat timestamp_ntz, montant double, "
        "produit string"
    ),
}

# Columns required for a purchase to be valid.
REQUIRED_ACHAT_COLUMNS = ("id_achat", "id_client", "date_achat", "montant")

# Attributes of the customer dimension, in column order.
CLIENT_ATTRIBUTES = ("nom", "email", "pays", "date_inscription")

# Sequence column that records arrival order. It can have any orderable type.
SEQ = "seq"

# Primary key and write timestamp of a document in the serving layer.
KEY = "_id"
WRITTEN_AT = "_written_at"

INPUT_SCHEMAS = {
    "raw_achats": (
        "seq bigint, id_achat string, id_client string, date_achat string, montant string, "
        "produit string, delivered_on date"
    ),
    "raw_clients": (
        "seq bigint, id_client string, nom string, email string, date_inscription string, "
        "pays string, delivered_on date"
    ),
    "lake_achats": (
        "id_achat bigint, id_client bigint, date_achat timestamp_ntz, montant double, "
        "produit string, loaded_at timestamp_ntz"
    ),
    "lake_clients": (
        "seq bigint, id_client bigint, nom string, email string, date_inscription timestamp_ntz, "
        "pays string, loaded_at timestamp_ntz"
    ),
    "source_files": (
        "file_id bigint, object_name string, uploaded_at timestamp_ntz, csv_text string"
    ),
    "served_clients": (
        "_id bigint, nom string, email string, pays string, date_inscription timestamp_ntz, "
        "note string, _written_at timestamp_ntz"
    ),
    "served_docs": (
        "doc_id bigint, collection_name string, doc_json string, _written_at timestamp_ntz"
    ),
    "api_responses": (
        "response_id bigint, endpoint string, http_status int, received_at timestamp_ntz, "
        "payload string"
    ),
    "dashboard_filters": (
        "filter_id bigint, start_date date, end_date date, countries array<string>, "
        "products array<string>"
    ),
}

# Serving schema of each gold table. Dates are represented as midnight timestamps.
SERVED_FIELDS = {
    "dim_client": {
        "id_client": "bigint",
        "nom": "string",
        "email": "string",
        "pays": "string",
        "date_inscription": "timestamp_ntz",
    },
    "dim_date": {
        "date": "timestamp_ntz",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
    },
    "fact_purchases": {
        "id_achat": "bigint",
        "id_client": "bigint",
        "date_achat": "timestamp_ntz",
        "montant": "double",
        "produit": "string",
        "pays": "string",
        "date": "timestamp_ntz",
    },
    "agg_daily": {
        "date": "timestamp_ntz",
        "transactions": "bigint",
        "revenue": "double",
        "avg_ticket": "double",
    },
    "agg_monthly": {
        "year_month": "string",
        "revenue": "double",
        "revenue_prev": "double",
        "pct_change": "double",
    },
    "revenue_by_country": {
        "pays": "string",
        "revenue": "double",
        "transactions": "bigint",
    },
    "stats_by_product": {
        "produit": "string",
        "count": "bigint",
        "revenue": "double",
        "mean": "double",
        "median": "double",
        "std": "double",
    },
    "kpis": {
        "total_revenue": "double",
        "total_transactions": "bigint",
        "avg_order_value": "double",
    },
}

GOLD_TABLES = tuple(SERVED_FIELDS)
