-- uses: classified_lines, dim_products
select stock_code, p.description, count(*) as line_count,
    count(distinct invoice_id) as invoice_count, sum(line_amount)::decimal(28, 2) as net_revenue,
    min(invoice_date) as first_invoice_date, max(invoice_date) as last_invoice_date
from classified_lines join dim_products p using (stock_code)
where p.is_merchandise and not regexp_full_match(stock_code, '[0-9]{5,}[A-Z]{0,2}')
group by all
