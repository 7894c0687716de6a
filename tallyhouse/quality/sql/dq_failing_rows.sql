-- uses: stg_invoices, classified_lines
-- Models made from a tested lookup and a raw table without gaps can only fail on the calendar.
with sheets as (
    select 'sheet_year_one' as name, * from sheet_year_one
    union all select 'sheet_year_two', * from sheet_year_two
), cells(table_name, column_name, is_missing) as (
    select name, unnest(['invoice', 'stockcode', 'quantity', 'invoicedate', 'price', 'country']),
        unnest([
            invoice is null, stockcode is null, quantity is null, invoicedate is null,
            price is null, country is null
        ])
    from sheets
    union all
    select 'stock_code_draft', unnest(['stock_code', 'product_type']),
        unnest([stock_code is null, product_type is null])
    from stock_code_draft
), early as (
    from classified_lines where _loaded_at < timestamp '2011-07-01'
), orphans(column_name, state, value) as (
    select 'invoice_date', 'current', invoice_date::varchar from classified_lines
    where year(invoice_date) not between 2009 and 2012
    union all
    select 'invoice_date', 'stale', invoice_date::varchar from classified_lines
    where invoice_date not between date '2009-01-01' and date '2011-06-30'
    union all
    select 'stock_code', 'stale', stock_code from classified_lines
    where stock_code not in (select stock_code from early)
    union all
    select 'customer_id', 'stale', customer_id::varchar from classified_lines
    where customer_id <> -1 and customer_id not in (select customer_id from early)
)
select 'relationships' as test_kind, 'fct_invoice_lines' as table_name, column_name as column_names,
    state as dimension_state, value as failing_value, count(*) as row_count
from orphans group by all
union all
select 'not_null', table_name, column_name, null, null, count(*)
from cells where is_missing group by table_name, column_name
union all
select 'unique', 'stock_code_draft', 'stock_code', null, stock_code, count(*)
from stock_code_draft group by stock_code having count(stock_code) > 1
union all
select 'unique', 'stg_invoices', 'invoice_id,stock_code', null, invoice_id || '|' || stock_code,
    count(*)
from stg_invoices group by invoice_id, stock_code having count(*) > 1
union all
select 'accepted_values', 'stock_code_draft', 'product_type', null, product_type, count(*)
from stock_code_draft
where product_type not in ('postage', 'fee', 'adjustment', 'charity', 'voucher', 'test', 'other')
group by product_type
