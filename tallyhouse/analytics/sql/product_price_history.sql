-- uses: purchases
with daily as (
    select stock_code, invoice_date, unit_price
    from purchases
    group by stock_code, invoice_date, unit_price
    qualify row_number() over (
        partition by stock_code, invoice_date order by count(*) desc, unit_price
    ) = 1
), periods as (
    select stock_code, unit_price, min(invoice_date) as valid_from, count(*) as purchase_days
    from (
        select *, row_number() over (partition by stock_code order by invoice_date)
            - row_number() over (partition by stock_code, unit_price order by invoice_date) as run
        from daily
    )
    group by stock_code, unit_price, run
)
select *, lead(valid_from) over in_order as valid_to,
    lag(unit_price) over in_order as previous_price
from periods
window in_order as (partition by stock_code order by valid_from)
