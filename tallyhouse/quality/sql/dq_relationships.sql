-- uses: classified_lines, dim_products, dim_customers, dim_date
with early as (
    from classified_lines where _loaded_at < timestamp '2011-07-01'
), looked_up(column_name, value, is_current, is_in_stale) as (
    select 'stock_code', stock_code, stock_code in (select stock_code from dim_products),
        stock_code in (select stock_code from early)
    from classified_lines
    union all
    select 'invoice_date', invoice_date::varchar, invoice_date in (select date_day from dim_date),
        invoice_date between date '2009-01-01' and date '2011-06-30'
    from classified_lines
    union all
    select 'customer_id', customer_id::varchar,
        customer_id in (select customer_id from dim_customers),
        customer_id = -1 or customer_id in (select customer_id from early)
    from classified_lines
)
select dimension_state, column_name, count(value) as checked_rows,
    count(*) filter (not is_found) as orphan_rows,
    count(distinct value) filter (not is_found) as orphan_keys, orphan_rows = 0 as passed
from (
    select *, unnest(['current', 'stale']) as dimension_state,
        unnest([is_current, is_in_stale]) as is_found
    from (values ('stock_code'), ('invoice_date'), ('customer_id')) checked(column_name)
    left join looked_up using (column_name)
)
group by dimension_state, column_name
