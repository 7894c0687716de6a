-- uses: accepted_sheet_lines, source_drift_by_day
select * from raw_invoice
where invoice_date::date not in (select invoice_day from source_drift_by_day)
union all by name
select * exclude (sheet_name),
    (select coalesce(max(_loaded_at), timestamp '1970-01-01') from raw_invoice) + interval 1 hour
        as _loaded_at
from accepted_sheet_lines
where invoice_date::date in (select invoice_day from source_drift_by_day)
