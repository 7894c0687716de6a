-- uses: dim_date, dim_products, dim_customers, fct_invoice_lines, fct_invoices
-- uses: mart_revenue_daily, mart_revenue_monthly, mart_revenue_by_country
-- uses: mart_daily_transaction_detail, mart_customer_rfm
with filled as (
    select 'raw_invoice' as table_name, count(*) as checked_rows,
        count(columns('^(invoice_id|stock_code|quantity|invoice_date|unit_price|country)$'))
    from raw_invoice
    union all by name
    select 'stg_invoices' as table_name, count(*) as checked_rows,
        count(columns('^(invoice_id|stock_code|quantity|invoice_ts|unit_price|country)$'))
    from stg_invoices
    union all by name
    select 'stock_code_type' as table_name, count(*) as checked_rows,
        count(columns('^(stock_code|product_type)$'))
    from stock_code_type
    union all by name
    select 'dim_products' as table_name, count(*) as checked_rows,
        count(columns('^(stock_code|product_type)$'))
    from dim_products
    union all by name
    select 'dim_date' as table_name, count(*) as checked_rows,
        count(columns('^(date_day)$'))
    from dim_date
    union all by name
    select 'dim_customers' as table_name, count(*) as checked_rows,
        count(columns('^(customer_id)$'))
    from dim_customers
    union all by name
    select 'mart_customer_rfm' as table_name, count(*) as checked_rows,
        count(columns('^(customer_id)$'))
    from mart_customer_rfm
    union all by name
    select 'fct_invoice_lines' as table_name, count(*) as checked_rows,
        count(columns('^(invoice_id|line_number)$'))
    from fct_invoice_lines
    union all by name
    select 'fct_invoices' as table_name, count(*) as checked_rows,
        count(columns('^(invoice_id)$'))
    from fct_invoices
    union all by name
    select 'mart_revenue_daily' as table_name, count(*) as checked_rows,
        count(columns('^(invoice_date)$'))
    from mart_revenue_daily
    union all by name
    select 'mart_revenue_monthly' as table_name, count(*) as checked_rows,
        count(columns('^(invoice_month)$'))
    from mart_revenue_monthly
    union all by name
    select 'mart_revenue_by_country' as table_name, count(*) as checked_rows,
        count(columns('^(country)$'))
    from mart_revenue_by_country
    union all by name
    select 'mart_daily_transaction_detail' as table_name, count(*) as checked_rows,
        count(columns('^(stock_code|country|report_date|is_cancelled|is_merchandise)$'))
    from mart_daily_transaction_detail
    union all by name
    select 'stock_code_draft' as table_name, count(*) as checked_rows,
        count(columns('^(stock_code|product_type)$'))
    from stock_code_draft
    union all by name
    select 'sheet_year_one' as table_name, count(*) as checked_rows,
        count(columns('^(invoice|stockcode|quantity|invoicedate|price|country)$'))
    from sheet_year_one
    union all by name
    select 'sheet_year_two' as table_name, count(*) as checked_rows,
        count(columns('^(invoice|stockcode|quantity|invoicedate|price|country)$'))
    from sheet_year_two
)
select table_name, column_name, checked_rows, checked_rows - filled_rows as null_rows,
    checked_rows = filled_rows as passed
from (
    unpivot filled on columns(* exclude (table_name, checked_rows))
    into name column_name value filled_rows
)
