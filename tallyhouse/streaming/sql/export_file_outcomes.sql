-- uses: parsed_export_lines
select file_name, count(*) filter (status = 'loaded') as loaded_lines,
    count(*) filter (status = 'rejected') as rejected_lines,
    count(*) filter (status = 'skipped') as skipped_lines,
    coalesce(sum(quantity * unit_price), 0)::decimal(28, 2) as loaded_amount,
    max(invoice_date) as last_invoice_ts
from parsed_export_lines
group by file_name
