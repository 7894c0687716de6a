select *,
    if(abs(price) < 0.001, 0, try_cast(price::varchar as decimal(10, 2)))::decimal(10, 2) as cents,
    case
        when invoice is null then 'null_invoice'
        when stockcode is null then 'null_stockcode'
        when quantity is null then 'null_quantity'
        when invoicedate is null then 'null_invoicedate'
        when price is null then 'null_price'
        when country is null then 'null_country'
        when cents is null then 'bad_price'
        else 'accepted'
    end as verdict
from (
    select *, 'sheet_year_one' as sheet_name from sheet_year_one
    union all by name
    select *, 'sheet_year_two' as sheet_name from sheet_year_two
)
