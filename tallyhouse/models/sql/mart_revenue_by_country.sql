-- uses: revenue_at_every_grain
select * exclude (invoice_date, invoice_month) from revenue_at_every_grain where country is not null
