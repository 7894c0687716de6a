-- uses: classified_lines
select invoice_date, transaction_type, count(*) as line_count,
    count(distinct invoice_id) as invoice_count, sum(quantity)::bigint as total_quantity,
    sum(line_amount)::decimal(28, 2) as net_revenue
from classified_lines
where invoice_date between date '2010-11-15' and date '2011-01-14'
group by all
