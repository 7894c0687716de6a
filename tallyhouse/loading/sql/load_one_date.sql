-- uses: load_backfill
select * from raw_invoice where invoice_date::date <> date '2011-03-15'
union all by name
select * from load_backfill where invoice_date::date = date '2011-03-15'
