-- uses: classified_lines, dim_products
select grouping(invoice_month, country, product_type)::int as rollup_level,
    invoice_month, country, product_type,
    sum(if(transaction_type = 'return', 0, line_amount))::decimal(28, 2) as gross_revenue,
    sum(if(transaction_type = 'return', -line_amount, 0))::decimal(28, 2) as cancelled_revenue,
    sum(line_amount)::decimal(28, 2) as net_revenue,
    count(distinct invoice_id) as invoice_count,
    count(distinct nullif(customer_id, -1)) as customer_count
from (select *, date_trunc('month', invoice_date)::date as invoice_month from classified_lines)
join dim_products using (stock_code)
group by cube (invoice_month, country, product_type)
having count(*) > 0
