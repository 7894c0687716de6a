-- uses: classified_lines
select customer_id, max(invoice_date) as last_purchase_date,
    ((select max(invoice_date) from classified_lines) - max(invoice_date))::int as recency,
    count(distinct invoice_id) filter (transaction_type <> 'return') as frequency,
    sum(if(is_merchandise, line_amount, 0))::decimal(28, 2) as monetary
from classified_lines
where customer_id <> -1
group by customer_id
