with loads as (
    select date_trunc('month', invoice_date)::date as invoice_month, _loaded_at,
        count(*) as late_lines, sum(quantity * unit_price)::decimal(28, 2) as net_change
    from raw_invoice
    group by all
)
select *, (_loaded_at::date - last_day(invoice_month) - 2)::int as days_after_close,
    (net_before + net_change)::decimal(28, 2) as net_after
from loads a, lateral (
    select coalesce(sum(net_change), 0)::decimal(28, 2) as net_before
    from loads b
    where b.invoice_month = a.invoice_month and b._loaded_at < a._loaded_at
)
where _loaded_at >= last_day(invoice_month) + 2
