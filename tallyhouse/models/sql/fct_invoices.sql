-- uses: classified_lines
select invoice_id, max(customer_id) as customer_id,
    first(country order by customer_id desc, country desc) as country,
    min(invoice_date) as invoice_date, invoice_id like 'C%' as is_cancelled,
    count(*) as line_count, count(distinct stock_code) as distinct_product_count,
    sum(quantity)::bigint as total_quantity,
    sum(if(is_merchandise, line_amount, 0))::decimal(28, 2) as merchandise_revenue,
    sum(if(is_merchandise, 0, line_amount))::decimal(28, 2) as non_merchandise_revenue,
    sum(line_amount)::decimal(28, 2) as net_revenue
from classified_lines
group by invoice_id
