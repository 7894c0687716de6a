"""Explicit schemas for the input tables. The library never relies on schema inference."""

RAW_INVOICE = (
    "invoice_id string, stock_code string, description string, quantity bigint, "
    "invoice_date timestamp_ntz, unit_price decimal(10,2), customer_id bigint, country string, "
    "_loaded_at timestamp_ntz"
)
SHEET = (
    "invoice string, stockcode string, description string, quantity bigint, "
    "invoicedate timestamp_ntz, price double, customer_id bigint, country string"
)
LOOKUP = "stock_code string, product_type string"
EXPORT_LINES = (
    "file_name string, line_no bigint, line_text string, exported_at timestamp_ntz"
)
LOAD_REQUESTS = "request_id bigint, is_backfill boolean, date_arg string, requested_at timestamp_ntz"

INPUT_SCHEMAS = {
    "raw_invoice": RAW_INVOICE,
    "sheet_year_one": SHEET,
    "sheet_year_two": SHEET,
    "stock_code_type": LOOKUP,
    "stock_code_draft": LOOKUP,
    "export_lines": EXPORT_LINES,
    "load_requests": LOAD_REQUESTS,
}

# Maps source column headers, in file order, to raw table column names.
SOURCE_HEADERS = {
    "Invoice": "invoice_id",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "unit_price",
    "Customer ID": "customer_id",
    "Country": "country",
}
SOURCE_COLUMNS = tuple(SOURCE_HEADERS.values())
RAW_COLUMNS = (*SOURCE_COLUMNS, "_loaded_at")
