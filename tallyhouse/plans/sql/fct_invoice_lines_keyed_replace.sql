-- uses: classified_lines
with batches as (
    select * exclude (description),
        (_loaded_at >= timestamp '2011-01-01')::int + (_loaded_at >= timestamp '2011-07-01')::int
            + (_loaded_at >= timestamp '2011-11-01')::int as batch
    from classified_lines
), numbered as (
    select *, row_number() over (
        partition by batch, invoice_id
        order by invoice_ts, stock_code, quantity, unit_price, _loaded_at, customer_id, country
    )::int as line_number
    from batches
)
select * exclude (batch) from numbered
qualify batch = max(batch) over (partition by invoice_id, line_number)
