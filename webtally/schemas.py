"""Column names and types shared across jobs."""

# Schema of the shop's analytics export, in column order.
SESSION_TYPES = {
    "fullVisitorId": "string",
    "channelGrouping": "string",
    "time": "double",
    "country": "string",
    "city": "string",
    "totalTransactionRevenue": "double",
    "transactions": "double",
    "timeOnSite": "double",
    "pageviews": "double",
    "sessionQualityDim": "double",
    "date": "string",
    "visitId": "double",
    "type": "string",
    "productRefundAmount": "double",
    "productQuantity": "double",
    "productPrice": "double",
    "productRevenue": "double",
    "productSKU": "string",
    "v2ProductName": "string",
    "v2ProductCategory": "string",
    "productVariant": "string",
    "currencyCode": "string",
    "itemQuantity": "double",
    "itemRevenue": "double",
    "transactionRevenue": "double",
    "transactionId": "string",
    "pageTitle": "string",
    "searchKeyword": "string",
    "pagePathLevel1": "string",
    "eCommerceAction_type": "string",
    "eCommerceAction_step": "double",
    "eCommerceAction_option": "string",
}
SESSION_COLUMNS = tuple(SESSION_TYPES)
TEXT_COLUMNS = tuple(name for name, dtype in SESSION_TYPES.items() if dtype == "string")
NUMBER_COLUMNS = tuple(
    name for name, dtype in SESSION_TYPES.items() if dtype == "double"
)
REQUIRED_COLUMNS = ("productPrice", "country", "v2ProductName")

VISITOR = "fullVisitorId"
CHANNEL = "channelGrouping"
PRODUCT = "v2ProductName"
ACTION = "eCommerceAction_type"
VISIT_KEY = (VISITOR, "visitId")

# Values of the action column.
VIEW = "2"
ADD_TO_CART = "3"
CHECKOUT = "5"
PURCHASE = "6"

LEVEL_KEY = ("site", "level")
PAGE_KEY = (*LEVEL_KEY, "page")
BATCH_KEY = (*LEVEL_KEY, "start_page")
ENTRY_KEY = (*LEVEL_KEY, "link")
FETCH_ORDER = ("fetched_at", "fetch_id")

# Placeholder for catalog entries whose detail page returned no title.
MISSING_TITLE = "N/A"
