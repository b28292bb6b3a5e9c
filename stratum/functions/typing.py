"""Typing landing text into proper column types, with a quarantine for bad values.

Parsing rules, applied to every typed (non-text) column:

* surrounding spaces are trimmed; null, empty text and the text ``NULL`` in
  any case are missing values and become null;
* integers are an optional minus sign and digits;
* decimals are the same with at most one decimal point;
* booleans are ``True``/``1`` and ``False``/``0``, case ignored;
* dates are ``YYYY-MM-DD``;
* timestamps are ``YYYY-MM-DD HH:MM:SS`` with up to seven fraction digits,
  truncated (not rounded) to microseconds;
* binary values are hex text after ``0x``.

Text columns keep their text unchanged, except that the text ``NULL`` becomes
null.  A value that is present but does not parse makes the whole row fail:
it goes to the quarantine with its original text and the name of the first
failing column, in table order.  Every expression here is a built-in Spark
function, so typing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})?$"
HEX_PATTERN = r"^0[xX]([0-9A-Fa-f]{2})*$"
TRUE_TEXT = ("true", "1")
FALSE_TEXT = ("false", "0")

# Column types of the typed tables, in table order.
CUSTOMER_TYPES = {
    "CustomerID": "bigint", "CustomerName": "string", "BillToCustomerID": "bigint",
    "CustomerCategoryID": "int", "BuyingGroupID": "int", "PrimaryContactPersonID": "bigint",
    "AlternateContactPersonID": "bigint", "DeliveryMethodID": "int", "DeliveryCityID": "bigint",
    "PostalCityID": "bigint", "CreditLimit": "decimal(18,2)", "AccountOpenedDate": "date",
    "StandardDiscountPercentage": "decimal(18,3)", "IsStatementSent": "boolean",
    "IsOnCreditHold": "boolean", "PaymentDays": "int", "PhoneNumber": "string",
    "FaxNumber": "string", "DeliveryRun": "string", "RunPosition": "string",
    "WebsiteURL": "string", "DeliveryAddressLine1": "string", "DeliveryAddressLine2": "string",
    "DeliveryPostalCode": "string", "DeliveryLocation": "string", "PostalAddressLine1": "string",
    "PostalAddressLine2": "string", "PostalPostalCode": "string", "LastEditedBy": "bigint",
    "ValidFrom": "timestamp_ntz", "ValidTo": "timestamp_ntz", "year": "int", "month": "int",
}
CUSTOMER_CATEGORY_TYPES = {
    "CustomerCategoryID": "int", "CustomerCategoryName": "string", "LastEditedBy": "bigint",
    "ValidFrom": "timestamp_ntz", "ValidTo": "timestamp_ntz", "year": "int", "month": "int",
}
INVOICE_TYPES = {
    "InvoiceID": "bigint", "CustomerID": "bigint", "BillToCustomerID": "bigint",
    "OrderID": "bigint", "DeliveryMethodID": "int", "ContactPersonID": "bigint",
    "AccountsPersonID": "bigint", "SalespersonPersonID": "bigint", "PackedByPersonID": "bigint",
    "InvoiceDate": "date", "CustomerPurchaseOrderNumber": "string", "IsCreditNote": "boolean",
    "CreditNoteReason": "string", "Comments": "string", "DeliveryInstructions": "string",
    "InternalComments": "string", "TotalDryItems": "int", "TotalChillerItems": "int",
    "DeliveryRun": "string", "RunPosition": "string", "ReturnedDeliveryData": "string",
    "ConfirmedDeliveryTime": "timestamp_ntz", "ConfirmedReceivedBy": "string",
    "LastEditedBy": "bigint", "LastEditedWhen": "timestamp_ntz", "year": "int", "month": "int",
}
INVOICE_LINE_TYPES = {
    "InvoiceLineID": "bigint", "InvoiceID": "bigint", "StockItemID": "bigint",
    "Description": "string", "PackageTypeID": "int", "Quantity": "int",
    "UnitPrice": "decimal(18,2)", "TaxRate": "decimal(18,3)", "TaxAmount": "decimal(18,2)",
    "LineProfit": "decimal(18,2)", "ExtendedPrice": "decimal(18,2)", "LastEditedBy": "bigint",
    "LastEditedWhen": "timestamp_ntz", "year": "int", "month": "int",
}
STOCK_ITEM_TYPES = {
    "StockItemID": "bigint", "StockItemName": "string", "SupplierID": "int", "ColorID": "int",
    "UnitPackageID": "int", "OuterPackageID": "int", "Brand": "string", "Size": "string",
    "LeadTimeDays": "int", "QuantityPerOuter": "int", "IsChillerStock": "boolean",
    "Barcode": "string", "TaxRate": "decimal(18,3)", "UnitPrice": "decimal(18,2)",
    "RecommendedRetailPrice": "decimal(18,2)", "TypicalWeightPerUnit": "decimal(18,3)",
    "MarketingComments": "string", "InternalComments": "string", "Photo": "binary",
    "CustomFields": "string", "Tags": "string", "SearchDetails": "string",
    "LastEditedBy": "bigint", "ValidFrom": "timestamp_ntz", "ValidTo": "timestamp_ntz",
    "year": "int", "month": "int",
}
STOCK_GROUP_TYPES = {
    "StockGroupID": "int", "StockGroupName": "string", "LastEditedBy": "bigint",
    "year": "int", "month": "int",
}
STOCK_ITEM_STOCK_GROUP_TYPES = {
    "StockItemStockGroupID": "bigint", "StockItemID": "bigint", "StockGroupID": "int",
    "LastEditedBy": "bigint", "LastEditedWhen": "timestamp_ntz", "year": "int", "month": "int",
}

TYPES = {
    "sales_customer": CUSTOMER_TYPES,
    "sales_customer_category": CUSTOMER_CATEGORY_TYPES,
    "sales_invoice": INVOICE_TYPES,
    "sales_invoice_line": INVOICE_LINE_TYPES,
    "warehouse_stock_item": STOCK_ITEM_TYPES,
    "warehouse_stock_group": STOCK_GROUP_TYPES,
    "warehouse_stock_item_stock_group": STOCK_ITEM_STOCK_GROUP_TYPES,
}


def present(c: Column) -> Column:
    """The trimmed text, or null when it is missing (null, empty or ``NULL``)."""
    t = F.trim(c)
    return F.when((t == "") | (F.upper(t) == "NULL"), F.lit(None).cast("string")).otherwise(t)


def parse(c: Column, type_name: str) -> Column:
    """Parse landing text into ``type_name``; null when missing or unparseable."""
    if type_name == "string":
        return keep_text(c)
    return parse_present(present(c), type_name)


def keep_text(c: Column) -> Column:
    """Text column rule: unchanged, except that the text ``NULL`` becomes null."""
    return F.when(F.upper(F.trim(c)) == "NULL", F.lit(None).cast("string")).otherwise(c)


def parse_present(t: Column, type_name: str) -> Column:
    """Parse an already trimmed, non-missing text ``t`` (see :func:`present`)."""
    if type_name in ("bigint", "int", "smallint"):
        return _guarded(t, INT_PATTERN, type_name)
    if type_name.startswith("decimal"):
        return _guarded(t, DECIMAL_PATTERN, type_name)
    if type_name == "boolean":
        lower = F.lower(t)
        return (F.when(lower.isin(*TRUE_TEXT), F.lit(True))
                .when(lower.isin(*FALSE_TEXT), F.lit(False)))
    if type_name == "date":
        return _guarded(t, DATE_PATTERN, "date")
    if type_name in ("timestamp_ntz", "timestamp"):
        return F.when(t.rlike(TIMESTAMP_PATTERN), F.substring(t, 1, 26).try_cast(type_name))
    if type_name == "binary":
        return F.when(t.rlike(HEX_PATTERN), F.unhex(F.substring(t, 3, 1 << 30)))
    raise ValueError(f"no parsing rule for type {type_name}")


def _guarded(t: Column, pattern: str, type_name: str) -> Column:
    return F.when(t.rlike(pattern), t.try_cast(type_name))


def fails(c: Column, type_name: str) -> Column:
    """True when the value is present but does not parse into ``type_name``."""
    if type_name == "string":
        return F.lit(False)
    return present(c).isNotNull() & parse(c, type_name).isNull()


def _staged(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Original text, plus each typed column parsed once, plus the first failing column.

    Trimming, parsing and the failure test are separate projections, so each
    value is trimmed and parsed exactly once and every projection stays small
    enough for whole-stage code generation.
    """
    names = list(types)
    trimmed = df.select(*[F.col(c) for c in names],
                        *[present(F.col(c)).alias(f"_p{i}") for i, c in enumerate(names)
                          if types[c] != "string"])
    parsed = trimmed.select(
        *[F.col(c) for c in names],
        *[F.col(f"_p{i}") for i, c in enumerate(names) if types[c] != "string"],
        *[(keep_text(F.col(c)) if types[c] == "string" else parse_present(F.col(f"_p{i}"), types[c]))
          .alias(f"_v{i}") for i, c in enumerate(names)],
    )
    checks = [F.when(F.col(f"_p{i}").isNotNull() & F.col(f"_v{i}").isNull(), F.lit(c))
              for i, c in enumerate(names) if types[c] != "string"]
    bad = F.coalesce(*checks) if checks else F.lit(None).cast("string")
    # Always true, but known at run time only: else a filter on the column would move below the
    # projections, with a copy of every expression, and parse each value several times more.
    bad = F.when(F.spark_partition_id() >= 0, bad)
    return parsed.select(*[F.col(c) for c in names], *[F.col(f"_v{i}") for i in range(len(names))],
                         bad.alias("bad_column"))


def parsed_rows(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Every row parsed, to be stored and then split by :func:`sound` and :func:`failing`; only rows that fail keep their text."""
    staged = _staged(df, types)
    return staged.withColumns({c: F.when(F.col("bad_column").isNotNull(), F.col(c)) for c in types})


def typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Rows whose every value parses, with typed columns (repeats kept)."""
    return sound(_staged(df, types), types)


def quarantine(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Rows with a value that does not parse: original text plus ``bad_column``."""
    return failing(_staged(df, types), types)


def sound(staged: DataFrame, types: dict[str, str]) -> DataFrame:
    """The typed columns of parsed rows without a failing value."""
    return staged.where(F.col("bad_column").isNull()).select(
        *[F.col(f"_v{i}").alias(c) for i, c in enumerate(types)])


def failing(staged: DataFrame, types: dict[str, str]) -> DataFrame:
    """The original text of parsed rows with a failing value, plus ``bad_column``."""
    return staged.where(F.col("bad_column").isNotNull()).select(*list(types), "bad_column")


def duck_present(c: str) -> str:
    """DuckDB form of :func:`present` for a column expression ``c``."""
    return f"CASE WHEN trim({c}) = '' OR upper(trim({c})) = 'NULL' THEN NULL ELSE trim({c}) END"


def duck_fails(c: str, t: str) -> str:
    """DuckDB form of :func:`fails` for a column expression ``c``."""
    return f"({duck_present(c)} IS NOT NULL AND {duck_parse(c, t)} IS NULL)"


def duck_parse(c: str, t: str) -> str:
    """DuckDB form of :func:`parse` for a column expression ``c``."""
    p = duck_present(c)
    if t == "string":
        return f"CASE WHEN upper(trim({c})) = 'NULL' THEN NULL ELSE {c} END"
    if t in ("bigint", "int"):
        return f"CASE WHEN regexp_matches({p}, '{INT_PATTERN}') THEN TRY_CAST({p} AS {t.upper()}) END"
    if t.startswith("decimal"):
        return f"CASE WHEN regexp_matches({p}, '{DECIMAL_PATTERN}') THEN TRY_CAST({p} AS {t.upper()}) END"
    if t == "boolean":
        return (f"CASE WHEN lower({p}) IN ('true', '1') THEN TRUE "
                f"WHEN lower({p}) IN ('false', '0') THEN FALSE END")
    if t == "date":
        return f"CASE WHEN regexp_matches({p}, '{DATE_PATTERN}') THEN TRY_CAST({p} AS DATE) END"
    if t.startswith("timestamp"):
        return (f"CASE WHEN regexp_matches({p}, '{TIMESTAMP_PATTERN}') "
                f"THEN TRY_CAST(substr({p}, 1, 26) AS TIMESTAMP) END")
    if t == "binary":
        return f"CASE WHEN regexp_matches({p}, '{HEX_PATTERN}') THEN unhex(substr({p}, 3)) END"
    raise ValueError(t)


def typed_sql(table: str, types: dict[str, str], quarantined: bool = False) -> str:
    """DuckDB SQL applying the same rules; states what ``typed``/``quarantine`` return."""
    quoted = {c: f'"{c}"' for c in types}
    bad = " ".join(
        f"WHEN {duck_present(quoted[c])} IS NOT NULL AND ({duck_parse(quoted[c], t)}) IS NULL THEN '{c}'"
        for c, t in types.items() if t != "string"
    )
    bad_expr = f"CASE {bad} END" if bad else "NULL"
    if quarantined:
        cols = ", ".join(quoted[c] for c in types)
        return (f"SELECT * FROM (SELECT {cols}, {bad_expr} AS bad_column FROM {table}) "
                f"WHERE bad_column IS NOT NULL")
    cols = ", ".join(f"{duck_parse(quoted[c], t)} AS {quoted[c]}" for c, t in types.items())
    return f"SELECT {cols} FROM {table} WHERE ({bad_expr}) IS NULL"


# SQL stating the typed tables and the invoice line quarantine.
INVOICE_TYPED_SQL = typed_sql("sales_invoice", INVOICE_TYPES)
INVOICE_LINE_TYPED_SQL = typed_sql("sales_invoice_line", INVOICE_LINE_TYPES)
CUSTOMER_TYPED_SQL = typed_sql("sales_customer", CUSTOMER_TYPES)
STOCK_ITEM_TYPED_SQL = typed_sql("warehouse_stock_item", STOCK_ITEM_TYPES)
INVOICE_LINE_QUARANTINE_SQL = typed_sql("sales_invoice_line", INVOICE_LINE_TYPES, quarantined=True)
