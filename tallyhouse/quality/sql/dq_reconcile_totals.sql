-- uses: classified_lines, fct_invoices
with totals(check_name, actual, expected) as (
    select 'lines_vs_raw', (select sum(line_amount) from classified_lines),
        (select sum(quantity * unit_price) from raw_invoice)
    union all
    select 'invoices_vs_lines', (select sum(net_revenue) from fct_invoices),
        (select sum(line_amount) from classified_lines)
    union all
    select 'stale_lines_vs_raw',
        (select sum(line_amount) from classified_lines where _loaded_at < timestamp '2011-11-01'),
        (select sum(quantity * unit_price) from raw_invoice)
)
select check_name, coalesce(actual, 0)::decimal(28, 2) as actual_total,
    coalesce(expected, 0)::decimal(28, 2) as expected_total,
    (actual_total - expected_total)::decimal(28, 2) as difference,
    abs(difference) <= 0.01 and (actual is null) = (expected is null) as passed
from totals
