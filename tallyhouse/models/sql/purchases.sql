-- uses: fct_invoice_lines
select *, date_trunc('month', invoice_date)::date as invoice_month
from fct_invoice_lines
where transaction_type = 'sale' and quantity > 0 and unit_price > 0
