select _loaded_at, count(*) as row_count, sum(quantity * unit_price)::decimal(28, 2) as amount,
    count(*) filter (_loaded_at::date - invoice_date::date > 1) as late_rows,
    max(_loaded_at::date - invoice_date::date)::int as max_delay_days,
    lag(_loaded_at) over (order by _loaded_at) as previous_loaded_at,
    coalesce(_loaded_at > previous_loaded_at + interval 36 hours, false) as was_stale
from raw_invoice
group by _loaded_at
