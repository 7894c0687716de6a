with periods as (
    select *, unnest([strftime(invoice_date, '%Y-%m'), 'all']) as period from raw_invoice
), cells(period, column_name, is_text, value, number) as (
    select period, 'invoice_id', true, invoice_id, null::decimal(38, 2) from periods
    union all select period, 'stock_code', true, stock_code, null from periods
    union all select period, 'description', true, description, null from periods
    union all select period, 'country', true, country, null from periods
    union all select period, 'quantity', false, quantity::varchar, quantity from periods
    union all select period, 'unit_price', false, unit_price::varchar, unit_price from periods
    union all select period, 'customer_id', false, customer_id::varchar, customer_id from periods
    union all
    select period, 'invoice_date', false, strftime(invoice_date, '%Y-%m-%d %H:%M:%S'),
        epoch_us(invoice_date)
    from periods
), counted as (
    select *, count(*) as n from cells group by all
)
select period, column_name, sum(n)::bigint as row_count,
    sum(if(value is null, n, 0))::bigint as null_rows, count(value) as distinct_values,
    if(is_text, count(distinct translate(
        trim(value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    )), null) as normalized_values,
    first(value order by number, value) filter (value is not null) as min_value,
    last(value order by number, value) filter (value is not null) as max_value,
    first(value order by n desc, number, value) filter (value is not null) as top_value,
    max(if(value is null, 0, n)) as top_rows
from counted
group by period, column_name, is_text
