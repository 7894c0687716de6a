-- uses: classified_lines
select stock_code,
    sum(if(transaction_type = 'sale', quantity, 0))::bigint as sold_quantity,
    sum(if(transaction_type = 'sale', line_amount, 0))::decimal(28, 2) as sold_revenue,
    sum(if(transaction_type = 'return', -quantity, 0))::bigint as returned_quantity,
    sum(if(transaction_type = 'return', -line_amount, 0))::decimal(28, 2) as returned_revenue,
    sum(if(transaction_type = 'adjustment', quantity, 0))::bigint as adjustment_quantity,
    count(distinct customer_id) filter (transaction_type = 'return' and customer_id <> -1)
        as returning_customers,
    if(sold_quantity > 0, returned_quantity / sold_quantity, null) as return_rate
from classified_lines
where is_merchandise
group by stock_code
