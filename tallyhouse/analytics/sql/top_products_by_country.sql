-- uses: classified_lines, dim_products
select sellers.*, description,
    row_number() over (market order by net_revenue desc, stock_code)::int as revenue_rank,
    net_revenue::double / sum(net_revenue) over market as revenue_share
from (
    select country, date_trunc('month', invoice_date)::date as invoice_month, stock_code,
        sum(quantity)::bigint as net_quantity, sum(line_amount)::decimal(28, 2) as net_revenue
    from classified_lines
    where is_merchandise
    group by all
) sellers join dim_products using (stock_code)
where net_revenue > 0
window market as (partition by country, invoice_month)
qualify revenue_rank <= 10
