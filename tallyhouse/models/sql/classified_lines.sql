-- uses: stg_invoices
select * exclude (product_type) replace (coalesce(customer_id, -1) as customer_id),
    invoice_ts::date as invoice_date,
    case
        when invoice_id like 'C%' then 'return'
        when product_type is not null then product_type
        when unit_price = 0 then 'adjustment'
        else 'sale'
    end as transaction_type,
    product_type is null as is_merchandise,
    (quantity * unit_price)::decimal(18, 2) as line_amount
from stg_invoices left join stock_code_type using (stock_code)
