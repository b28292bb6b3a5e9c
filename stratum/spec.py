"""Table descriptions for the landing zone.

A landing entity is a folder of Hive-partitioned CSV files
(``<lake>/<directory>/year=YYYY/month=MM/*.csv``), each file starting with one
header line.  Every column is a nullable string; ``year`` and ``month`` are not
in the files but come from the folder names.  A :class:`TableSpec` holds all a
load needs: where the files are, the declared columns (bound by position) and
which year folders a load reads.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StringType, StructField, StructType

PARTITION_COLUMNS = ("year", "month")


@dataclass(frozen=True)
class TableSpec:
    """One landing entity.

    ``entity`` names the raw table (``raw_<entity>``) and the external table
    (``ext_<entity>``).  ``directory`` is the folder below the lake root; it
    is stored, not derived, because folder names do not follow one rule.
    ``globs`` are the partition patterns a load reads, relative to
    ``directory``.
    """

    entity: str
    directory: str
    columns: tuple[str, ...]
    globs: tuple[str, ...] = ("year=2013/month=*",)
    partition_columns: tuple[str, ...] = field(default=PARTITION_COLUMNS)

    @property
    def all_columns(self) -> tuple[str, ...]:
        return self.columns + self.partition_columns

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def raw_table(self) -> str:
        return f"raw_{self.entity}"

    @property
    def external_table(self) -> str:
        return f"ext_{self.entity}"

    def data_schema(self) -> StructType:
        """The declared file columns, all nullable strings."""
        return StructType([StructField(c, StringType(), True) for c in self.columns])

    def schema(self) -> StructType:
        """File columns followed by the partition columns, all strings.

        Declaring ``year`` and ``month`` as strings keeps a folder named
        ``month=01`` as the text ``01`` instead of the inferred integer 1.
        """
        return StructType([StructField(c, StringType(), True) for c in self.all_columns])

    def with_globs(self, *globs: str) -> "TableSpec":
        return TableSpec(self.entity, self.directory, self.columns, tuple(globs), self.partition_columns)

    def year_globs(self, *years: int | str) -> "TableSpec":
        return self.with_globs(*(f"year={y}/month=*" for y in years))


# Declared columns of the seven landing entities, in file order.
CUSTOMER_COLUMNS = (
    "CustomerID", "CustomerName", "BillToCustomerID", "CustomerCategoryID", "BuyingGroupID",
    "PrimaryContactPersonID", "AlternateContactPersonID", "DeliveryMethodID", "DeliveryCityID",
    "PostalCityID", "CreditLimit", "AccountOpenedDate", "StandardDiscountPercentage",
    "IsStatementSent", "IsOnCreditHold", "PaymentDays", "PhoneNumber", "FaxNumber", "DeliveryRun",
    "RunPosition", "WebsiteURL", "DeliveryAddressLine1", "DeliveryAddressLine2",
    "DeliveryPostalCode", "DeliveryLocation", "PostalAddressLine1", "PostalAddressLine2",
    "PostalPostalCode", "LastEditedBy", "ValidFrom", "ValidTo",
)
CUSTOMER_CATEGORY_COLUMNS = (
    "CustomerCategoryID", "CustomerCategoryName", "LastEditedBy", "ValidFrom", "ValidTo",
)
INVOICE_COLUMNS = (
    "InvoiceID", "CustomerID", "BillToCustomerID", "OrderID", "DeliveryMethodID",
    "ContactPersonID", "AccountsPersonID", "SalespersonPersonID", "PackedByPersonID",
    "InvoiceDate", "CustomerPurchaseOrderNumber", "IsCreditNote", "CreditNoteReason", "Comments",
    "DeliveryInstructions", "InternalComments", "TotalDryItems", "TotalChillerItems",
    "DeliveryRun", "RunPosition", "ReturnedDeliveryData", "ConfirmedDeliveryTime",
    "ConfirmedReceivedBy", "LastEditedBy", "LastEditedWhen",
)
INVOICE_LINE_COLUMNS = (
    "InvoiceLineID", "InvoiceID", "StockItemID", "Description", "PackageTypeID", "Quantity",
    "UnitPrice", "TaxRate", "TaxAmount", "LineProfit", "ExtendedPrice", "LastEditedBy",
    "LastEditedWhen",
)
STOCK_ITEM_COLUMNS = (
    "StockItemID", "StockItemName", "SupplierID", "ColorID", "UnitPackageID", "OuterPackageID",
    "Brand", "Size", "LeadTimeDays", "QuantityPerOuter", "IsChillerStock", "Barcode", "TaxRate",
    "UnitPrice", "RecommendedRetailPrice", "TypicalWeightPerUnit", "MarketingComments",
    "InternalComments", "Photo", "CustomFields", "Tags", "SearchDetails", "LastEditedBy",
    "ValidFrom", "ValidTo",
)
STOCK_GROUP_COLUMNS = ("StockGroupID", "StockGroupName", "LastEditedBy")
STOCK_ITEM_STOCK_GROUP_COLUMNS = (
    "StockItemStockGroupID", "StockItemID", "StockGroupID", "LastEditedBy", "LastEditedWhen",
)

CUSTOMER = TableSpec("sales_customer", "sales.customers", CUSTOMER_COLUMNS)
CUSTOMER_CATEGORY = TableSpec(
    "sales_customer_category", "sales.customercategories", CUSTOMER_CATEGORY_COLUMNS
)
INVOICE = TableSpec(
    "sales_invoice", "sales.invoices", INVOICE_COLUMNS,
    globs=("year=2013/month=*", "year=2016/month=*"),
)
INVOICE_LINE = TableSpec(
    "sales_invoice_line", "sales.invoicelines", INVOICE_LINE_COLUMNS,
    globs=("year=2016/month=*", "year=2013/month=*"),
)
STOCK_ITEM = TableSpec("warehouse_stock_item", "warehouse.stockitem", STOCK_ITEM_COLUMNS)
STOCK_GROUP = TableSpec("warehouse_stock_group", "warehouse.stockgroups", STOCK_GROUP_COLUMNS)
STOCK_ITEM_STOCK_GROUP = TableSpec(
    "warehouse_stock_item_stock_group", "warehouse.stockitemstockgroups",
    STOCK_ITEM_STOCK_GROUP_COLUMNS,
)

# The seven ready-made loads, keyed by load name.
LOADS: dict[str, TableSpec] = {
    "customer_load": CUSTOMER,
    "customer_category_load": CUSTOMER_CATEGORY,
    "invoice_load": INVOICE,
    "invoice_line_load": INVOICE_LINE,
    "stock_item_load": STOCK_ITEM,
    "stock_group_load": STOCK_GROUP,
    "stock_item_stock_group_load": STOCK_ITEM_STOCK_GROUP,
}

SPECS: dict[str, TableSpec] = {spec.entity: spec for spec in LOADS.values()}


def spec_for(entity: str) -> TableSpec:
    return SPECS[entity]
