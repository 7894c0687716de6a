select customer_id, first(country order by invoice_date desc, country desc) as country,
    min(invoice_date) as first_invoice_ts, max(invoice_date) as last_invoice_ts,
    min(invoice_date)::date as first_invoice_date
from raw_invoice
where customer_id <> -1
group by customer_id
union all values (-1, 'UNKNOWN', null, null, null)
