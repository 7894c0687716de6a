-- uses: judged_sheet_rows
select invoice as invoice_id, stockcode as stock_code, description, quantity,
    date_trunc('second', invoicedate) as invoice_date, cents as unit_price, customer_id, country,
    sheet_name
from judged_sheet_rows
where verdict = 'accepted'
