-- uses: classified_lines
with invoices as (
    select invoice_id, count(*) as line_count, sum(line_amount)::decimal(28, 2) as net_revenue,
        count(distinct customer_id) as many_customers, count(distinct country) as many_countries,
        count(distinct invoice_date) as many_days,
        count(*) filter (transaction_type = 'return' and quantity >= 0) as return_not_negative,
        count(*) filter (transaction_type = 'sale' and (quantity < 0 or unit_price < 0))
            as negative_sale
    from classified_lines
    group by invoice_id
)
from (
    unpivot invoices on columns(* exclude (invoice_id, line_count, net_revenue))
    into name rule_name value found
)
where found > if(rule_name like 'many%', 1, 0)
