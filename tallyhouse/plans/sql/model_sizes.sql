-- uses: dim_date, dim_products, dim_customers, fct_invoice_lines, fct_invoices
-- uses: mart_revenue_daily, mart_revenue_monthly, mart_revenue_by_country
-- uses: mart_daily_transaction_detail, mart_customer_rfm
from (
    select 'stock_code_type', count(*), null from stock_code_type
    union all
    select 'stg_invoices', count(*), null from stg_invoices
    union all
    select 'dim_date', count(*), null from dim_date
    union all
    select 'dim_products', count(*), null from dim_products
    union all
    select 'dim_customers', count(*), null from dim_customers
    union all
    select 'fct_invoice_lines', count(*), coalesce(sum(line_amount), 0)
    from fct_invoice_lines
    union all
    select 'fct_invoices', count(*), coalesce(sum(net_revenue), 0)
    from fct_invoices
    union all
    select 'mart_revenue_daily', count(*), coalesce(sum(net_revenue), 0)
    from mart_revenue_daily
    union all
    select 'mart_revenue_monthly', count(*), coalesce(sum(net_revenue), 0)
    from mart_revenue_monthly
    union all
    select 'mart_revenue_by_country', count(*), coalesce(sum(net_revenue), 0)
    from mart_revenue_by_country
    union all
    select 'mart_daily_transaction_detail', count(*), coalesce(sum(line_revenue), 0)
    from mart_daily_transaction_detail
    union all
    select 'mart_customer_rfm', count(*), coalesce(sum(monetary), 0)
    from mart_customer_rfm
) sizes(model, n, total)
