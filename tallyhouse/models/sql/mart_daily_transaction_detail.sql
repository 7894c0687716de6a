-- uses: classified_lines
select stock_code, country, invoice_date as report_date,
    transaction_type = 'return' as is_cancelled, is_merchandise,
    sum(quantity)::bigint as total_quantity,
    sum(if(transaction_type = 'adjustment', quantity, 0))::bigint as adjustment_quantity,
    sum(line_amount)::decimal(28, 2) as line_revenue
from classified_lines
group by all
