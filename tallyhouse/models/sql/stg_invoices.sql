select * exclude (invoice_date) replace (
        translate(trim(stock_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            as stock_code
    ),
    invoice_date as invoice_ts
from raw_invoice
