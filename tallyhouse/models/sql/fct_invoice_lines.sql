-- uses: classified_lines
select * exclude (description),
    row_number() over (
        partition by invoice_id
        order by invoice_ts, stock_code, quantity, unit_price, _loaded_at, customer_id, country
    )::int as line_number
from classified_lines
