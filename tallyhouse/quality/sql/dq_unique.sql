-- uses: dim_date, dim_products, dim_customers, fct_invoice_lines, fct_invoices
-- uses: mart_revenue_daily, mart_revenue_monthly, mart_revenue_by_country
-- uses: mart_daily_transaction_detail, mart_customer_rfm
with keys(table_name, key_columns, sizes) as (
    select 'stock_code_type', 'stock_code', list(n)
    from (select count(stock_code) as n from stock_code_type group by stock_code)
    union all
    select 'dim_products', 'stock_code', list(n)
    from (select count(stock_code) as n from dim_products group by stock_code)
    union all
    select 'dim_date', 'date_day', list(n)
    from (select count(date_day) as n from dim_date group by date_day)
    union all
    select 'dim_customers', 'customer_id', list(n)
    from (select count(customer_id) as n from dim_customers group by customer_id)
    union all
    select 'mart_customer_rfm', 'customer_id', list(n)
    from (select count(customer_id) as n from mart_customer_rfm group by customer_id)
    union all
    select 'fct_invoices', 'invoice_id', list(n)
    from (select count(invoice_id) as n from fct_invoices group by invoice_id)
    union all
    select 'fct_invoice_lines', 'invoice_id,line_number', list(n)
    from (
        select count(*) as n from fct_invoice_lines group by invoice_id, line_number
    )
    union all
    select 'mart_revenue_daily', 'invoice_date', list(n)
    from (select count(invoice_date) as n from mart_revenue_daily group by invoice_date)
    union all
    select 'mart_revenue_monthly', 'invoice_month', list(n)
    from (select count(invoice_month) as n from mart_revenue_monthly group by invoice_month)
    union all
    select 'mart_revenue_by_country', 'country', list(n)
    from (select count(country) as n from mart_revenue_by_country group by country)
    union all
    select 'mart_daily_transaction_detail',
        'stock_code,country,report_date,is_cancelled,is_merchandise', list(n)
    from (
        select count(*) as n from mart_daily_transaction_detail
        group by stock_code, country, report_date, is_cancelled, is_merchandise
    )
    union all
    select 'mart_daily_transaction_detail',
        'stock_code,country,report_date,is_cancelled', list(n)
    from (
        select count(*) as n from mart_daily_transaction_detail
        group by stock_code, country, report_date, is_cancelled
    )
    union all
    select 'stock_code_draft', 'stock_code', list(n)
    from (select count(stock_code) as n from stock_code_draft group by stock_code)
    union all
    select 'stg_invoices', 'invoice_id,stock_code', list(n)
    from (
        select count(*) as n from stg_invoices group by invoice_id, stock_code
    )
)
select table_name, key_columns, coalesce(list_sum(sizes), 0)::bigint as checked_rows,
    coalesce(len([n for n in sizes if n > 1]), 0) as repeated_keys,
    coalesce(list_sum([n for n in sizes if n > 1]), 0)::bigint as repeated_rows,
    repeated_keys = 0 as passed
from keys
