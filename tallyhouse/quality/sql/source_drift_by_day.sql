-- uses: accepted_sheet_lines
with source as (
    select * exclude (sheet_name) from accepted_sheet_lines
), mirror as (
    select * exclude (_loaded_at) from raw_invoice
), kinds as (
    select *, 'source' as kind from source
    union all select *, 'raw' from mirror
    union all select *, 'missing' from (from source except all from mirror)
    union all select *, 'surplus' from (from mirror except all from source)
)
select invoice_date::date as invoice_day,
    count(*) filter (kind = 'source') as source_rows, count(*) filter (kind = 'raw') as raw_rows,
    count(*) filter (kind = 'missing') as missing_rows,
    count(*) filter (kind = 'surplus') as surplus_rows,
    sum(quantity * unit_price * case kind when 'source' then 1 when 'raw' then -1 else 0 end)
        ::decimal(28, 2) as amount_difference
from kinds
group by invoice_day
having missing_rows + surplus_rows > 0
