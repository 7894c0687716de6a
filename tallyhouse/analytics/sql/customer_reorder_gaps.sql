-- uses: purchases
select customer_id, count(*) as order_days, avg(gap) as mean_gap,
    list_sort(list(gap))[count(*) // 2]::int as median_gap, max(gap)::int as max_gap,
    (max(today) - max(invoice_date))::int as days_since_last,
    days_since_last > 2 * median_gap as is_overdue
from (
    select *, (select max(invoice_date) from classified_lines) as today,
        invoice_date - lag(invoice_date) over (partition by customer_id order by invoice_date)
            as gap
    from (select distinct customer_id, invoice_date from purchases where customer_id <> -1)
)
group by customer_id
having count(*) > 1
