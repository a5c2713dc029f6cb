"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Strings treated as null in CSV input.
NULL_MARKERS = ("", "NA", "N/A", "nan", "NaN", "None", "null", "NULL")


@dataclass(frozen=True)
class Schema:
    """Column names and their data types. Columns are required unless listed as optional."""

    types: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        return [name for name in self.types if name not in self.optional]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.types.items()
        )


PRODUCT_FIELDS = {
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "price": "double",
    "rating": "double",
    "popularity": "double",
    "discount_pct": "double",
    "created_at": "string",
}

USER_FIELDS = {"user_id": "string", "segment": "string", "preferred_category": "string"}

INVOICE_FIELDS = {
    "invoice_id": "string",
    "user_id": "string",
    "product_id": "string",
    "price": "double",
    "purchase_date": "string",
}

REQUEST_OPTIONS = {
    "top_n": "int",
    "strategy": "string",
    "diversity_weight": "double",
    "category_filter": "string",
    "price_min": "double",
    "price_max": "double",
}

REQUEST_FIELDS = {"user_id": "string", **REQUEST_OPTIONS}

# Product changes store popularity as an integer count; it can be fractional only after imputation.
_COUNT_COLUMN_TYPES = {"popularity": "bigint"}

SCHEMAS = {
    "products": Schema(PRODUCT_FIELDS, optional=("product_name", "created_at")),
    "users": Schema(USER_FIELDS),
    "invoices": Schema(
        {**INVOICE_FIELDS, "received_at": "timestamp"}, optional=("received_at",)
    ),
    "rec_requests": Schema(
        {"request_id": "bigint", "requested_at": "timestamp", **REQUEST_FIELDS},
        optional=("requested_at", *REQUEST_OPTIONS),
    ),
    "endpoint_calls": Schema(
        {
            "call_id": "bigint",
            "called_at": "timestamp",
            "content_type": "string",
            "accept": "string",
            "body": "string",
        }
    ),
    "product_changes": Schema(
        {"change_id": "bigint", "changed_at": "timestamp", "deleted": "boolean"}
        | PRODUCT_FIELDS
        | _COUNT_COLUMN_TYPES,
        optional=("product_name", "created_at"),
    ),
    "upload_files": Schema(
        {
            "file_id": "bigint",
            "uploaded_at": "timestamp",
            "dataset": "string",
            "file_name": "string",
            "content": "string",
        },
        optional=("uploaded_at",),
    ),
    "custom_strategies": Schema(
        {"strategy": "string", "component": "string", "weight": "double"}
    ),
    "saved_encoder": Schema(
        {
            "slot": "int",
            "feature": "string",
            "label": "string",
            "center": "double",
            "spread": "double",
        }
    ),
    "saved_models": Schema(
        {
            "model_name": "string",
            "run": "int",
            "covariance_type": "string",
            "n_components": "int",
            "converged": "boolean",
            "n_iter": "int",
            "weights": "array<double>",
            "means": "array<array<double>>",
            "covariances": "array<array<double>>",
        }
    ),
}
