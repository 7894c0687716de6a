-- uses: revenue_after_loads
select period as invoice_month, * exclude (load, period)
from revenue_after_loads
where load = 'backfill'
    and not exists (from accepted_sheet_lines where year(invoice_date) not between 2009 and 2012)
