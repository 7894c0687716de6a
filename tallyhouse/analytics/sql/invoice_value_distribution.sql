with orders as (
    select invoice_id, country, year(invoice_date)::int as invoice_year,
        sum(quantity * unit_price)::decimal(28, 2) as value
    from raw_invoice
    where invoice_id not like 'C%'
    group by all
)
select country, invoice_year, n as order_count, v[(n * 25 + 99) // 100] as p25,
    v[(n * 50 + 99) // 100] as p50, v[(n * 75 + 99) // 100] as p75, v[(n * 90 + 99) // 100] as p90,
    v[(n * 99 + 99) // 100] as p99, v[n] as max_value, list_sum(v)::double / n as mean_value
from (
    select country, invoice_year, count(*) as n, list_sort(list(value)) as v
    from orders
    group by all
)
