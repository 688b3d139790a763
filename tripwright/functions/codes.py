"""Code tables of the trip records and a column function that applies them."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Technology provider codes (VendorID) and their names.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc", 6: "Vendor 6", 7: "Vendor 7"}
VENDOR_DEFAULT = "Unknown"

# Rate codes (RatecodeID) and their descriptions; 99 is the feed's "unknown".
RATE_CODE_DESCRIPTIONS = {1: "Standard rate", 2: "JFK", 3: "Newark", 4: "Nassau or Westchester",
                          5: "Negotiated fare", 6: "Group ride", 99: "Unknown"}
RATE_CODE_DEFAULT = "Other"

# Payment type codes and their descriptions.
PAYMENT_TYPE_DESCRIPTIONS = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute",
                             5: "Unknown", 6: "Voided trip"}
PAYMENT_TYPE_DEFAULT = "Unknown"


def _sql_text(v) -> str:
    return "'" + str(v).replace("'", "''") + "'"


def label(code: Column | str, mapping: dict, default: str) -> Column:
    """Describe a code with a mapping; other values and NULL get ``default``.

    One CASE expression, so it stays inside generated code. Given a column
    name, the expression is built from SQL text in a single call.
    """
    if isinstance(code, str):
        whens = " ".join(f"WHEN {int(k)} THEN {_sql_text(v)}" for k, v in mapping.items())
        return F.expr(f"CASE `{code}` {whens} ELSE {_sql_text(default)} END")
    expr = None
    for key, text in mapping.items():
        expr = (F.when(code == F.lit(key), F.lit(text)) if expr is None
                else expr.when(code == F.lit(key), F.lit(text)))
    return expr.otherwise(F.lit(default))


def vendor_name(code: Column | str) -> Column:
    return label(code, VENDOR_NAMES, VENDOR_DEFAULT)


def rate_code_desc(code: Column | str) -> Column:
    return label(code, RATE_CODE_DESCRIPTIONS, RATE_CODE_DEFAULT)


def payment_type_desc(code: Column | str) -> Column:
    return label(code, PAYMENT_TYPE_DESCRIPTIONS, PAYMENT_TYPE_DEFAULT)
