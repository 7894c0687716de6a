-- uses: stg_invoices
select stock_code,
    first(description order by invoice_ts desc, description desc)
        filter (description is not null) as description,
    coalesce(min(product_type), 'merchandise') as product_type,
    count(product_type) = 0 as is_merchandise,
    min(invoice_ts) as first_invoice_ts, max(invoice_ts) as last_invoice_ts
from stg_invoices left join stock_code_type using (stock_code)
group by stock_code
