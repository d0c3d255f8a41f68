"""Explicit schemas of the source tables.

Money and quantities are DECIMAL(18,2), keys BIGINT, times TIMESTAMP_NTZ (the
source stores local times without a zone). Reading with these schemas rather
than inferring them keeps every job's output types stable.
"""

BILLS = (
    "sale_id BIGINT, shop_id BIGINT, invoice_no BIGINT, sale_date TIMESTAMP_NTZ, "
    "gross_amount DECIMAL(18,2), net_amount DECIMAL(18,2), adjustment_comments STRING, "
    "employee_id BIGINT, cust_name STRING, external_ref_id STRING, external_ref_type STRING, "
    "additional_comments STRING, synced_at TIMESTAMP_NTZ"
)

BILL_LINES = (
    "sale_line_item_id BIGINT, shop_id BIGINT, sale_id BIGINT, unit_price DECIMAL(18,2), "
    "qty DECIMAL(18,2), product_item_id BIGINT, product_code STRING"
)

APP_ORDERS = (
    "id BIGINT, external_order_id STRING, payload STRING, created_at TIMESTAMP_NTZ, is_processed INT"
)

STOCK_MOVES = (
    "str_item_id BIGINT, str_id BIGINT, str_name STRING, str_date TIMESTAMP_NTZ, "
    "product_item_id BIGINT, str_quantity DECIMAL(18,2), dispatch_quantity DECIMAL(18,2), "
    "receive_quantity DECIMAL(18,2), dispatch_shop_id BIGINT, receive_shop_id BIGINT, "
    "product_price DECIMAL(18,2), cost_price DECIMAL(18,2)"
)

OUTLETS = "shop_id BIGINT, shop_name STRING, shop_code STRING, address STRING"

STAFF = "shop_employee_id BIGINT, shop_id BIGINT, field_name STRING, employee_type_id BIGINT"

PRODUCT_DEFS = "product_id BIGINT, item_name STRING"

PRODUCT_MAP = "product_item_id BIGINT, product_id BIGINT"

BARCODES = "product_item_id BIGINT, field_name STRING, product_code STRING"

SHOP_STOCK = (
    "shop_inventory_id BIGINT, shop_id BIGINT, quantity DECIMAL(18,2), product_item_id BIGINT, "
    "closing_inv DECIMAL(18,2)"
)

BRANCH_SETUP = "shop_id BIGINT, branch_name STRING, is_active BOOLEAN, monthly_target DECIMAL(18,2)"

TARGET_SHEET = (
    "target_id BIGINT, kind STRING, shop_id BIGINT, category_id BIGINT, category_name STRING, "
    "employee_id BIGINT, employee_name STRING, customer_name STRING, product_name STRING, "
    "monthly_target DECIMAL(18,2), target_type STRING, is_active BOOLEAN, created_at TIMESTAMP_NTZ"
)

TRANSFER_TIMES = "str_item_id BIGINT, dispatched_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"

SHOP_INCIDENTS = (
    "incident_id BIGINT, kind STRING, shop_id BIGINT, occurred_at TIMESTAMP_NTZ, product_item_id BIGINT, "
    "qty DECIMAL(18,2), customer_id BIGINT, complaint_status_id BIGINT, updated_at TIMESTAMP_NTZ"
)

CASH_CLOSING = (
    "closing_id BIGINT, shop_id BIGINT, tr_type STRING, last_closing_date TIMESTAMP_NTZ, "
    "last_closing_amount DECIMAL(18,2), closing_date TIMESTAMP_NTZ, closing_amount DECIMAL(18,2)"
)

ATTENDANCE = (
    "attendance_id BIGINT, shop_id BIGINT, employee_id BIGINT, attendance_date TIMESTAMP_NTZ, "
    "time_in TIMESTAMP_NTZ, time_out TIMESTAMP_NTZ, status STRING"
)

SCHEMAS = {
    "bills": BILLS,
    "bill_lines": BILL_LINES,
    "app_orders": APP_ORDERS,
    "stock_moves": STOCK_MOVES,
    "outlets": OUTLETS,
    "staff": STAFF,
    "product_defs": PRODUCT_DEFS,
    "product_map": PRODUCT_MAP,
    "barcodes": BARCODES,
    "shop_stock": SHOP_STOCK,
    "branch_setup": BRANCH_SETUP,
    "target_sheet": TARGET_SHEET,
    "transfer_times": TRANSFER_TIMES,
    "shop_incidents": SHOP_INCIDENTS,
    "cash_closing": CASH_CLOSING,
    "attendance": ATTENDANCE,
}

# Source keys: the columns each table declares unique.
BILL_KEY = ("sale_id", "shop_id", "invoice_no")
