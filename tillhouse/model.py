"""Constants for the retail data model: source columns, channels, segments and id formats."""

CUSTOMER_FIELDS = ("customer_id", "name", "country", "segment", "created_at")
PRODUCT_FIELDS = ("sku", "category", "cost", "active")
ORDER_FIELDS = (
    "order_id",
    "customer_id",
    "sku",
    "quantity",
    "unit_price",
    "order_date",
    "channel",
)

# Order lines that match on these columns describe the same sale or return.
BUSINESS_EVENT_KEY = ("order_id", "customer_id", "sku", "order_date", "channel")

# Prefix and minimum number of digits for each id column.
ID_FORMATS = {"order_id": ("O", 6), "customer_id": ("C", 4), "sku": ("SKU", 4)}

# Sales channels accepted in staging, mapped to their display names.
CHANNELS = {
    "ecommerce": "E-commerce",
    "retail": "Retail",
    "wholesale": "Wholesale",
    "export": "Export",
}

# Customer segments.
SEGMENTS = ("Wholesale", "Corporate", "Distributor", "E-commerce", "Retail")

# Placeholder for a missing country, segment or category.
UNKNOWN = "Unknown"

# Source system codes for orders.
FILE = "FILE"
WEB = "WEB"
