-- uses: judged_sheet_rows
select sheet_name, verdict, count(*) as row_count,
    min(invoicedate) as first_invoice_ts, max(invoicedate) as last_invoice_ts
from judged_sheet_rows
group by all
