-- uses: classified_lines, covering_calendar, dim_products, dim_customers
select year, quarter, is_weekend, product_type, dim_customers.country as home_country,
    count(*) as line_count, sum(quantity)::bigint as total_quantity,
    sum(line_amount)::decimal(28, 2) as net_revenue
from classified_lines
left join covering_calendar on invoice_date = date_day
left join dim_products using (stock_code)
left join dim_customers using (customer_id)
group by all
