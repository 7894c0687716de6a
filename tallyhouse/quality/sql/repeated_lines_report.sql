-- uses: accepted_sheet_lines
with copies as (
    select * exclude (sheet_name), count(*) filter (sheet_name = 'sheet_year_one') as a,
        count(*) filter (sheet_name = 'sheet_year_two') as b
    from accepted_sheet_lines
    group by all
)
select invoice_date::date as invoice_day, sum(a + b)::bigint as row_count,
    sum(least(a, b))::bigint as overlap_rows,
    sum(least(a, b) * quantity * unit_price)::decimal(28, 2) as overlap_amount,
    sum(greatest(a, b) - 1)::bigint as repeated_rows,
    sum((greatest(a, b) - 1) * quantity * unit_price)::decimal(28, 2) as repeated_amount
from copies
group by invoice_day
having max(a + b) > 1
