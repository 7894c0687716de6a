-- uses: classified_lines
select invoice_date, invoice_month, country,
    sum(if(is_return, 0, line_amount))::decimal(28, 2) as gross_revenue,
    sum(if(is_return, -line_amount, 0))::decimal(28, 2) as cancelled_revenue,
    sum(line_amount)::decimal(28, 2) as net_revenue,
    sum(if(is_merchandise, line_amount, 0))::decimal(28, 2) as merchandise_revenue,
    sum(if(is_merchandise, 0, line_amount))::decimal(28, 2) as non_merchandise_revenue,
    count(distinct invoice_id) as total_invoice_count,
    count(distinct invoice_id) filter (is_return) as cancelled_invoice_count,
    sum(if(transaction_type = 'adjustment', quantity, 0))::bigint as adjustment_quantity
from (
    select *, transaction_type = 'return' as is_return,
        date_trunc('month', invoice_date)::date as invoice_month
    from classified_lines
)
group by grouping sets (invoice_date, invoice_month, country)
